"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

The rules' limits are loosened or tightened together, by one factor per stratum. Each factor on a
fixed grid is a hypothesis, "this rejects too many good documents", which labelled documents test
with the exact binomial distribution (Angelopoulos and others, "Learn then Test", 2021). Within a
stratum the factors are tested in a fixed sequence, from lax to strict, which costs no confidence.
Across strata the Bonferroni correction applies. Everything is done with built-in functions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions.quoting import backticked
from spokework.llm import text_columns
from spokework.llm.scratch import repartition_small_input, stored
from spokework.operators.lookup import LookupTable

# The fixed base rules: enough words, and not too many of them in repeated runs of five.
MIN_WORDS = 10
REPEAT_WIDTH = 5
MAX_REPEAT_PERCENT = 20

# Each calibrated rule is a ratio of two measures.
RATIOS = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# The customary limits of those ratios, and the factors by which calibration may scale them.
DEFAULT_LIMITS = {
    "symbols": 0.1,
    "capitals": 0.15,
    "duplicate_lines": 0.3,
    "repeated_words": 0.15,
}
CUTOFF_FACTORS = tuple(2 ** (step / 8) for step in range(-16, 41))


@dataclass(frozen=True)
class CalibrationConfig:
    """With probability ``confidence``, in every stratum at once, the calibrated rules reject at
    most the share ``false_rejection`` of the good documents that pass the base rules.

    It holds if the labelled documents are drawn at random from their strata.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    limits: Mapping[str, float] = field(default_factory=DEFAULT_LIMITS.copy)

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must be within (0, 1) and confidence within (0.5, 1)"
            )


def compute_text_metrics(docs: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the counts that the rules look at, ``base_failed`` and ``stratum`` (as JSON)."""
    text = F.col("text")
    stratum = F.to_json(F.struct(*map(backticked, strata))) if strata else F.lit("{}")
    words, lines = F.col("words"), F.col("lines")
    white_space = text_columns.count_characters(text, r"\x09-\x0D")
    visible = F.length(F.replace(text, F.lit(" "))) - white_space
    measured = (
        repartition_small_input(
            docs.select("doc_id", text.cast("string"), stratum.alias("stratum"))
        )
        .withColumn("words", text_columns.words(text))
        .withColumn("lines", text_columns.non_blank_lines(text))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            F.coalesce(visible, F.lit(0)).alias("word_chars"),
            text_columns.count_characters(text, "#*$%&|<>").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            text_columns.repeated_words(words, REPEAT_WIDTH).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            text_columns.count_characters(text, r"\p{Lu}").alias("n_capitals"),
            "stratum",
        )
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return measured.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def calibrate_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """The ``cutoff`` on ``severity`` for each ``stratum`` in which one can be certified.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Among the certified cutoffs
    the one with the fewest labelled mistakes is taken, and of several the middle one. The evidence
    comes along as ``n_good``, ``good_rejected``, ``bad_rejected`` and ``p_value``.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    verdicts = known.agg(F.max("quality").cast("long").alias("good"))
    factors = F.lit(list(CUTOFF_FACTORS))
    exceeded = F.size(F.filter(factors, lambda factor: factor < F.col("severity")))
    histogram = stored(
        measures.where(~F.col("base_failed"))
        .select(
            "doc_id",
            "stratum",
            _most_violated_rule(guarantee)["severity"].alias("severity"),
        )
        .distinct()
        .join(verdicts, "doc_id")
        .groupBy("stratum", exceeded.alias("exceeded"))
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )
    level = (1 - guarantee.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def rejected(label: str) -> Column:
        return F.sum(
            F.when(F.col("exceeded") > F.col("step"), F.col(label)).otherwise(0)
        )

    n_good = F.col("n_good")
    good_rejected = F.col("good_rejected")
    rate = guarantee.false_rejection
    tests = (
        histogram.select("*", F.posexplode(factors).alias("step", "cutoff"))
        .groupBy("stratum", "cutoff")
        .agg(
            F.sum("good").alias("n_good"),
            rejected("good").alias("good_rejected"),
            rejected("bad").alias("bad_rejected"),
        )
        # From the mean on a p-value is at least a half, and there is no need to sum it.
        .where(good_rejected < n_good * rate)
        .withColumn("p_value", binomial_cdf(good_rejected, n_good, rate))
    )
    # P-values only rise from lax to strict, so these are the tests before the first that fails.
    gain = F.col("bad_rejected") - good_rejected
    useful = tests.where((F.col("p_value") <= level) & (gain > 0))
    stratum = Window.partitionBy("stratum")
    best = useful.withColumn("best", gain == F.max(gain).over(stratum)).where("best")
    stricter = F.row_number().over(stratum.orderBy("cutoff")) - 1
    middle = stricter == F.floor(F.count("*").over(stratum) / 2)
    return best.withColumn("best", middle).where("best").drop("best")


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    guarantee: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Judge every document by the base rules and by the cutoff calibrated for its stratum.

    Returns the columns of ``measure_texts`` and ``severity`` (the largest ratio of a rule to its
    limit), ``worst_rule``, ``cutoff`` and ``kept``. A severity equal to the cutoff is kept.

    A stratum whose labels are too few, or show nothing to gain, has a null cutoff, and only the
    base rules apply to it. Null is a stratum like any other. A null or empty text has no words and
    fails. Labels other than 0 and 1 are ignored, and of two for one document the good one counts.
    Repeated rows are each judged but count once as evidence. Other columns are ignored.
    """
    measures = stored(compute_text_metrics(docs, strata))
    chosen = calibrate_cutoffs(measures, labels, guarantee)
    cutoffs = LookupTable(chosen.select("stratum", "cutoff"), ["stratum"])
    judged = cutoffs.attach(measures).withColumn(
        "worst", _most_violated_rule(guarantee)
    )
    passes = F.coalesce(F.col("worst.severity") <= F.col("cutoff"), F.lit(True))
    kept = (~F.col("base_failed") & passes).alias("kept")
    return judged.select(*measures.columns, "worst.*", "cutoff", kept)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials, for ``k`` up to ``n``.

    All the terms are summed, in logarithms so that none underflows.
    """

    def add_term(state: Column, i: Column) -> Column:
        term = state["term"] + F.when(i == 0, 0.0).otherwise(
            F.log((n - i + 1) / i * p / (1 - p))
        )
        total = F.greatest(state["total"], term) + F.log1p(
            F.exp(-F.abs(state["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    nothing = F.struct(
        (n * math.log1p(-p)).alias("term"), F.lit(-math.inf).alias("total")
    )
    return F.exp(F.aggregate(F.sequence(F.lit(0), k), nothing, add_term)["total"])


def _most_violated_rule(guarantee: CalibrationConfig) -> Column:
    def severity(rule: str) -> Column:
        part, whole = RATIOS[rule]
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return (ratio / guarantee.limits[rule]).alias("severity")

    rules = (
        F.struct(severity(rule), F.lit(rule).alias("worst_rule"))
        for rule in guarantee.limits
    )
    return F.array_max(F.array(*rules))
