"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes good, votes bad or abstains. No rule
is trusted by itself: expectation-maximisation over all documents estimates how often
each rule is right about good and about bad texts, and a document is kept when the
resulting posterior probability of being good is high enough.

Texts are only read by native expressions over one row. Spark counts the distinct vote
patterns, of which there are at most three to the number of rules however large the
corpus, and the driver estimates from these counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.native import SPACES, let, settled, words_of

#: Frequent function words by language.
LANGUAGES = {
    "en": "the of and to in is that it for was with be are on",
    "de": "der die das und ist nicht den von zu mit ein eine im für",
    "fr": "le la les de des et est que un une du dans pour qui",
    "es": "el los las y en es por con para se del una como su",
    "it": "il di che è e un per non una sono del della con si",
    "pt": "o a os as e do da em um uma que não para com",
    "nl": "de het een en van is dat in op te niet met voor zijn",
    "pl": "i w na z się nie do to że jest od po jak przez",
    "cs": "a v na se je že s z do o to by ve pro",
    "sv": "och att det i en som är på av för med den till inte",
    "da": "og at det i en som er på af for med den til ikke",
    "tr": "ve bir bu da de için ile çok o ne gibi daha olarak ama",
    "ru": "и в не на что с он как это по но из к за",
    "uk": "і в не на що з він як це по але та до за",
}
FUNCTION_WORDS = sorted({word for words in LANGUAGES.values() for word in words.split()})


#: Bits of a packed window that hold its position; the others hold bits of its hash.
_AT = 31


def _with_window_order(df: DataFrame) -> DataFrame:
    """Add ``windows``: each three-word window's hash bits and position in one long, sorted.

    Equal windows become neighbours. Longs sort many times faster than structs; the few
    windows whose kept hash bits agree by chance are told apart afterwards.
    """
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: _window_hash(i).bitwiseAND(F.lit(-1 << _AT).cast("long")).bitwiseOR(i.cast("long")),
    )
    return df.withColumn("windows", F.sort_array(F.when(F.size("words") > 2, hashed)))


def _window_hash(i: Column) -> Column:
    words = F.col("words")
    return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))


def _next_to_equal(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """Elements of a sorted array that have a neighbour with the same key."""
    return F.filter(
        ordered,
        lambda x, i: (key(x) == key(F.get(ordered, i - 1))) | (key(x) == key(F.get(ordered, i + 1))),
    )


def _repeated_words() -> Column:
    """Words lying in a window of three that occurs at least twice in the text."""
    alike = _next_to_equal(F.col("windows"), lambda x: F.shiftright(x, _AT))
    at = lambda x: x.bitwiseAND(F.lit((1 << _AT) - 1)).cast("int")
    hashed = F.sort_array(F.transform(alike, lambda x: F.struct(_window_hash(at(x)).alias("hash"), at(x).alias("at"))))
    repeated = let(hashed, lambda x: F.transform(_next_to_equal(x, lambda y: y["hash"]), lambda y: y["at"]))
    covered = let(
        repeated,
        lambda p: F.size(
            F.array_distinct(F.flatten(F.array(p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2))))
        ),
    )
    return F.coalesce(F.when(F.size("windows") > 1, covered), F.lit(0))


def _measures() -> dict[str, Column]:
    """The counts that the rules judge, from the columns that ``with_measures`` prepares."""
    text = F.col("text")
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": _repeated_words().cast("long"),
        "n_function_words": F.size(F.filter("words", lambda w: w.isin(*FUNCTION_WORDS))).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_shouts": F.regexp_count(text, F.lit("[!?]")).cast("long"),
    }


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's condition for a good and for a bad vote; it abstains where neither holds.

    A text without function words is only suspicious in a language whose words are known.
    """
    word_length, symbols = _share("word_chars", "n_words"), _share("n_symbols", "n_words")
    copies, repeats = _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words")
    function_words = _share("n_function_words", "n_words")
    capitals, shouts = _share("n_capitals", "word_chars"), _share("n_shouts", "n_words")
    never = F.lit(False)
    return {
        "function_words": (function_words > 0.1, (function_words < 0.03) & F.col("known")),
        "word_length": (never, ~word_length.between(2, 15)),
        "symbols": (never, symbols > 0.1),
        "line_copies": (never, (copies > 0.3) & (F.col("n_dup_lines") > 2)),
        "repeats": (never, repeats > 0.4),
        "capitals": (never, capitals > 0.3),
        "shouts": (never, shouts > 0.2),
    }


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (all columns of ``docs``), the measures, and ``votes``.

    ``votes`` has 1, -1 or 0 for each rule. A column ``lang`` tells the language, if there is one. A text without words gets no vote; it fails
    the minimum length anyway.
    """
    language = F.lower(F.substring(F.col("lang").cast("string"), 1, 2)) if "lang" in docs.columns else F.lit("")
    known = F.coalesce((language == "") | language.isin(*LANGUAGES), F.lit(True))
    texts = docs.select(F.struct("*").alias("row"), known.alias("known"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Columns of their own, not one nested expression: each array is then computed once.
    words = texts.withColumn("words", words_of(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    )
    measured = _with_window_order(words).select("row", "known", *(count.alias(name) for name, count in _measures().items()))
    some = F.col("n_words") > 0
    votes = [
        F.when(some & good, 1).when(some & bad, -1).otherwise(0).cast("tinyint").alias(name)
        for name, (good, bad) in _rules().items()
    ]
    return measured.withColumn("votes", F.struct(*votes)).drop("known")


@dataclass(frozen=True)
class RuleModel:
    """How often each rule votes either way on good and on bad texts."""

    prior: float  #: expected share of good texts
    #: (rule, vote): (share of good texts, share of bad texts) on which the rule votes so
    rates: dict[tuple[str, int], tuple[float, float]]

    def weight(self, name: str, vote: int) -> float:
        """What a vote adds to the log-odds of a text being good."""
        good, bad = self.rates.get((name, vote), (1, 1))
        return math.log(good / bad)

    def probability(self, votes: dict[str, int]) -> float:
        """Probability that a text with these votes is good; abstentions count for nothing."""
        odds = math.log(self.prior / (1 - self.prior)) + sum(self.weight(*vote) for vote in votes.items())
        return 1 / (1 + math.exp(-odds))

    def posterior(self) -> Column:
        """The same for the ``votes`` column."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, vote in self.rates:
            odds += F.when(F.col(f"votes.{name}") == vote, self.weight(name, vote)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(measured: DataFrame, prior: float = 0.8, iterations: int = 15) -> RuleModel:
    """Estimate the rules' accuracies from how they agree over all documents.

    Starts from rules that are right more often than not. A few imagined votes in these
    proportions keep a rule that rarely votes from being taken as certain. ``prior`` is set, not
    estimated: texts without a vote would pull it to wherever it started.
    """
    patterns = [(row["votes"].asDict(), row["count"]) for row in measured.groupBy("votes").count().collect()]
    start = {(name, vote): (0.6, 0.2) if vote == 1 else (0.02, 0.3) for name in _rules() for vote in (1, -1)}
    model = RuleModel(prior, start)
    for _ in range(iterations):
        good, bad = Counter(), Counter()
        for votes, count in patterns:
            share = model.probability(votes)
            for key in [*votes.items(), "all"]:
                good[key] += count * share
                bad[key] += count * (1 - share)
        rate = lambda kind, key, first: (kind[key] + 10 * first) / (kind["all"] + 10)
        model = RuleModel(prior, {key: (rate(good, key, g), rate(bad, key, b)) for key, (g, b) in start.items()})
    return model


def with_quality(measured: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior), ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated windows.
    ``kept``: not failed, and a posterior of ``least`` or more.
    """
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    return (
        measured.withColumn("quality", fit_rules(measured).posterior())
        .withColumn("base_failed", (words < 50) | (100 * repeats > 50 * words))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )


def document_quality(docs: DataFrame) -> DataFrame:
    """Quality report with one row for each row of ``docs`` (``doc_id``, ``text``).

    Repeated rows, also of one id, are judged each by itself; ids may be null.
    """
    measured = with_measures(docs.select("doc_id", "text", *(name for name in docs.columns if name == "lang"))).withColumn("row", F.struct("row.doc_id"))
    return with_quality(settled(measured)).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "votes",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; the texts are not shuffled."""
    judged = with_quality(with_measures(docs)).withColumn("part", F.spark_partition_id())
    # Reading the partition's number keeps the optimizer from moving the filter below the
    # measures, where it would compute them again for each use.
    return judged.where("kept and part >= 0").select("row.*")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report of the ``documents`` table."""
    return document_quality(spark.read.parquet(f"{folder}/documents.parquet"))
