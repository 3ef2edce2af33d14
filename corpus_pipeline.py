"""Prepare the ``documents`` table for training a language model, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of the
tables. Between stages the documents are written as Parquet and read again, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lethe.llm import jaccard, mixing, packing, pseudonyms, quality
from lethe.llm.native import shared_folder
from lethe.sources.fs import delete_tree


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by their estimated accuracy, find good."""
    return quality.keep_good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.keep_one_of_each_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal values.

    ``PSEUDONYM_KEY`` keeps them the same from run to run; without it, each run has its own secret.
    """
    return pseudonyms.with_pseudonyms(docs, key=os.environ.get("PSEUDONYM_KEY"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, ordered so that each stretch has the sources' target shares."""
    return mixing.mixed_documents(docs, stretches=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which tokens of which document fill which training sequence; stretches keep their mix of sources."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(docs, path, stretch=docs.columns[-1])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is the last one's.

    What a stage has written is deleted once the next one is complete, as it may hold
    personal values in clear.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_tree(spark, f"{folder}/{number - 1}")
    return docs
