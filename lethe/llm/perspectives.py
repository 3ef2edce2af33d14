"""Render a dialogue once from each participant's point of view, for training chat models.

In the text for one participant, that speaker is the assistant and all others are users
with names. Only what the speaker says, and the marker that ends it, is to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.native import let

START, END = "<|im_start|>", "<|im_end|>"
#: Turns of one text; a longer dialogue is rendered in parts, each for all its participants and with all instructions.
TURNS = 1024
#: Speaker whose turns are instructions, not part of the dialogue.
SYSTEM = "system"


def _heading(speaker: Column, own: Column) -> Column:
    role = (
        F.when(speaker == SYSTEM, SYSTEM).when(speaker == own, "assistant").otherwise(F.concat(F.lit("user name="), speaker))
    )
    return F.concat(F.lit(START), role, F.lit("\n"))


def _rendered(turns: Column, own: Column) -> Column:
    """Struct of the text and the ``[start, end)`` places, in characters, to learn from."""
    pieces = F.transform(
        turns,
        lambda t: F.struct(
            _heading(t["speaker"], own).alias("heading"),
            F.concat(t["text"], F.lit(END)).alias("said"),
            (t["speaker"] == own).alias("learned"),
        ),
    )

    def add(sofar: Column, piece: Column) -> Column:
        start = sofar["at"] + F.length(piece["heading"])
        end = start + F.length(piece["said"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(piece["learned"], F.concat(sofar["spans"], span)).otherwise(sofar["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return let(
        pieces,
        lambda p: F.struct(
            F.array_join(F.transform(p, lambda x: F.concat(x["heading"], x["said"])), "\n").alias("text"),
            F.aggregate(p, first, add)["spans"].alias("learn"),
        ),
    )


def perspectives(turns: DataFrame) -> DataFrame:
    """One row for each dialogue, part of it and speaker: ``conv_id``, ``part``, ``speaker``, ``text``, ``learn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and ``text``. Repeated
    rows count once; different rows of one turn follow each other by speaker and text. A
    null role is the speaker "unknown", a null text is empty, a null turn comes first, and
    rows without a dialogue are left out. Markers within texts are broken up.
    """
    speaker = F.coalesce("role", F.lit("unknown"))
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    said = F.struct(F.col("turn").alias("turn"), speaker.alias("speaker"), text.alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(0)).alias("part")
    turns = turns.where("conv_id is not null").select("conv_id", part, said.alias("said"))
    # What all parts of a long dialogue have in common: its speakers and its instructions.
    spoken = F.col("said.speaker")
    long = turns.groupBy("conv_id").agg(
        F.collect_set("part").alias("parts"),
        F.collect_set(spoken).alias("speakers"),
        F.collect_set(F.when(spoken == SYSTEM, F.col("said"))).alias("instructions"),
    )
    shared = long.where(F.size("parts") > 1).select("conv_id", F.explode("parts").alias("part"), "instructions", "speakers")
    own = turns.select("conv_id", "part", F.array("said").alias("said"), F.array(spoken).alias("speakers"))
    dialogues = (
        own.union(shared)
        .select("conv_id", "part", F.explode_outer("said").alias("said"), "speakers")
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("said")).alias("turns"), F.flatten(F.collect_set("speakers")).alias("speakers"))
    )
    speakers = F.array_distinct(F.filter("speakers", lambda s: s != SYSTEM))
    return (
        dialogues.withColumn("speaker", F.explode(speakers))
        .withColumn("rendered", _rendered(F.col("turns"), F.col("speaker")))
        .select("conv_id", "part", "speaker", "rendered.text", "rendered.learn")
    )


def perspectives_of_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue of the ``conversations`` table from each side."""
    return perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
