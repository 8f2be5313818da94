"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are aggregated per cell, one combination of the three. Iterative proportional fitting
(raking) then scales the cells' sampling rates to each margin in turn until they converge (Deming
and Stephan, 1940). The fit runs only on the aggregated cells and uses only built-in functions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.quoting import backticked
from spokework.llm import text_columns
from spokework.llm.scratch import Materializer, scratch, repartition_small_input, stored
from spokework.operators.lookup import LookupTable
from spokework.plans.workspace import generate_unique_name

# Keywords for assigning coarse topics to a corpus that has no topic labels.
TOPIC_WORDS = {
    "technical": ("api_key", "token", "password", "secret", "http", "function"),
    "legal": ("license", "copyright", "rights reserved", "terms of use"),
    "contact": ("mail", "phone", "address"),
}
DEFAULT_TOPIC = "general"


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to the observed shares raised to ``exponent``.

    An exponent of 1 preserves the observed distribution, and 0 makes it uniform.
    """

    exponent: float


type Target = TemperedTarget | Mapping[str | None, float]

DEFAULT_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(1.0),
}


@dataclass(frozen=True)
class MixConfig:
    """Target distribution and sampling settings for a data mix.

    ``targets`` maps each column to a ``TemperedTarget`` or to per-value weights. Weights are
    normalised over the values present in the data, and values without a weight are excluded.
    ``size`` is the mix's token count as a multiple of the corpus's, and ``max_epochs`` caps the
    expected copies of any document. A value that cannot reach its share under that cap is included
    in full.
    """

    targets: Mapping[str, Target] = field(default_factory=DEFAULT_TARGETS.copy)
    size: float = 0.5
    max_epochs: float = 1.0
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60

    def __post_init__(self) -> None:
        weights = [
            w
            for t in self.targets.values()
            if isinstance(t, Mapping)
            for w in t.values()
        ]
        if (
            not self.targets
            or min(self.size, self.max_epochs) <= 0
            or min(weights, default=0) < 0
        ):
            raise ValueError(
                "a recipe needs targets, a positive size and no negative weight"
            )


def profile_documents(
    docs: DataFrame, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` (the word count).

    The topic is the first one with a keyword that occurs as a case-insensitive substring of the
    text, falling back to ``DEFAULT_TOPIC``. A null or empty text gets that default and zero tokens.
    """
    lowercase_text = F.col("lowered")
    topic = F.lit(DEFAULT_TOPIC)
    for name, keywords in reversed(topic_words.items()):
        has_keyword = reduce(
            or_, (lowercase_text.contains(word.lower()) for word in keywords)
        )
        topic = F.when(has_keyword, name).otherwise(topic)
    n_tokens = F.size(text_columns.words(F.col("text"))).cast("long")
    return (
        repartition_small_input(docs.select("doc_id", "source", "lang", "text"))
        .withColumn("lowered", F.lower("text"))
        .select(
            "doc_id", "source", "lang", topic.alias("topic"), n_tokens.alias("n_tokens")
        )
    )


def fit_sampling_rates(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``rate``, the expected number of times each of a cell's tokens appears in the mix.

    ``cells`` must have ``tokens`` and ``cell``, an array with one value per target column. A cell's
    rate is the product of one raking factor per value, capped at ``max_epochs``. If the targets
    conflict, fitting stops on convergence or after ``max_sweeps``, and the last target is matched
    most closely.
    """
    margins = range(len(config.targets))
    log_weight = sum(F.col(f"weight_{margin}") for margin in margins)
    rate = F.least(config.size * F.exp(log_weight), F.lit(config.max_epochs))
    with scratch(cells.sparkSession) as materialize:
        # Hash the values to get null-safe join keys.
        join_keys = {
            f"key_{margin}": F.xxhash64(F.get("cell", margin)) for margin in margins
        }
        keyed_cells = materialize(cells.withColumns(join_keys))
        targets = enumerate(config.targets.values())
        factors = [
            _init_raking_factors(keyed_cells, *target, config.size, materialize)
            for target in targets
        ]

        def join_factors() -> DataFrame:
            return reduce(
                lambda df, m: df.join(factors[m], f"key_{m}"), margins, keyed_cells
            )

        for _ in range(config.max_sweeps):
            for margin in margins:
                factors[margin] = materialize(
                    _update_raking_factors(join_factors(), margin, rate)
                )
            deltas = reduce(DataFrame.union, (df.select("moved") for df in factors))
            if deltas.where(F.col("moved") > config.tolerance).isEmpty():
                break
        # Round away floating-point differences caused by summation order.
        return stored(
            join_factors().select(*cells.columns, F.round(rate, 10).alias("rate"))
        )


def compute_sample_counts(
    profiles: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``profiles`` must have ``doc_id``, ``n_tokens`` and the target columns in ``config``. Returns
    these plus ``rate``, the calibrated sampling probability (or expected copies, if above 1), and
    ``copies``, which is drawn from a hash of the id and seed so that reruns are reproducible.

    Null is treated as its own category in the margins, and a null or negative ``n_tokens`` counts
    as 0. Rows with the same id are counted separately but share a random draw. Empty input returns
    no rows. Other columns are ignored.
    """
    target_cols = [F.col(backticked(column)) for column in config.targets]
    profiles = stored(profiles.select("doc_id", *target_cols, "n_tokens"))
    cell = F.array(*(column.cast("string") for column in target_cols))
    tokens = F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
    rates = fit_sampling_rates(profiles.groupBy(cell.alias("cell")).agg(tokens), config)

    rate_lookup = LookupTable(
        rates.select(F.col("cell").alias("_cell"), "rate"), ["_cell"], stored=True
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 11) / 2.0**53
    )
    copies = F.ceil(F.col("rate") - uniform_draw).alias("copies")
    return rate_lookup.attach(profiles.withColumn("_cell", cell)).select(
        "doc_id", *target_cols, "n_tokens", "rate", copies
    )


def sample_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample the rows of ``docs`` according to ``compute_sample_counts``, keeping all columns."""
    copies = F.max("copies").cast("int").alias("copies")
    copies_per_id = (
        compute_sample_counts(profile_documents(docs), config)
        .groupBy("doc_id")
        .agg(copies)
    )
    key_name = generate_unique_name("id")
    join_key = F.xxhash64("doc_id")
    sampled_ids = LookupTable(
        copies_per_id.select(
            F.explode(F.array_repeat(join_key, "copies")).alias(key_name)
        ),
        [key_name],
    )
    return sampled_ids.attach(
        docs.withColumn(key_name, join_key), "inner", unique=True
    ).drop(key_name)


def _init_raking_factors(
    cells: DataFrame,
    margin: int,
    target: Target,
    size: float,
    materialize: Materializer,
) -> DataFrame:
    """Return the target token count and initial log factor for each value of a margin."""
    tokens, value = F.col("tokens"), F.col("value")
    if isinstance(target, TemperedTarget):
        target_weight = F.pow(tokens, target.exponent)
    else:
        map_entries = [
            F.lit(x)
            for v, w in target.items()
            if v is not None
            for x in (str(v), float(w))
        ]
        mapped_weight = (
            F.try_element_at(F.create_map(*map_entries), value)
            if map_entries
            else F.lit(0.0)
        )
        target_weight = F.when(value.isNull(), float(target.get(None, 0))).otherwise(
            mapped_weight
        )
    target_weight = F.coalesce(F.when(tokens > 0, target_weight), F.lit(0.0))

    grouped = cells.groupBy(f"key_{margin}", F.get("cell", margin).alias("value"))
    totals = materialize(grouped.agg(F.sum("tokens").alias("tokens")))
    total_tokens, total_weight = totals.agg(F.sum(tokens), F.sum(target_weight)).first()
    is_excluded = (target_weight == 0) & F.lit(not isinstance(target, TemperedTarget))
    return totals.select(
        f"key_{margin}",
        (target_weight * size * (total_tokens or 0) / (total_weight or 1.0)).alias(
            f"wanted_{margin}"
        ),
        F.when(is_excluded, -math.inf).otherwise(0.0).alias(f"weight_{margin}"),
        F.lit(0.0).alias(f"reached_{margin}"),
    )


def _update_raking_factors(cells: DataFrame, margin: int, rate: Column) -> DataFrame:
    """Rescale a margin's factors to its targets. ``moved`` is the change since the last sweep."""
    key_col, target_col, weight_col, previous_col = (
        f"{n}_{margin}" for n in ("key", "wanted", "weight", "reached")
    )
    expected_tokens = F.sum(rate * F.col("tokens"))
    step = F.coalesce(F.log(F.try_divide(target_col, expected_tokens)), F.lit(0.0))
    relative_change = F.abs(F.try_divide(previous_col, expected_tokens) - 1)
    return (
        cells.groupBy(key_col, target_col, weight_col, previous_col)
        .agg(
            step.alias("step"),
            expected_tokens.alias("reached"),
            relative_change.alias("moved"),
        )
        .withColumns(
            {
                weight_col: F.col(weight_col) + F.col("step"),
                previous_col: F.col("reached"),
            }
        )
        .drop("step", "reached")
    )
