"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def term_counts(terms: Column) -> Column:
    """Count each distinct string in an array, returning ``struct<term, term_count>`` sorted by term.

    Counting within the row avoids a ``groupBy`` on row and term.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        indices = F.sequence(F.lit(0), F.array_size(sorted_terms))
        run_ends = F.filter(
            indices,
            lambda i: ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i + 1)),
        )
        return let(run_ends, lambda ends: compute_run_lengths(sorted_terms, ends))

    def compute_run_lengths(sorted_terms: Column, run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: F.struct(
                F.get(sorted_terms, end).alias("term"),
                (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))).alias(
                    "term_count"
                ),
            ),
        )

    return let(F.sort_array(terms), run_length_encode)


def l2_norm(vector: Column) -> Column:
    """Return the L2 norm of a numeric array as a double, or null if any element is null."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def unit_vector(vector: Column) -> Column:
    """L2-normalize a numeric array. Returns null if the norm is null, zero or not finite."""
    return let(
        l2_norm(vector),
        lambda length: F.when(
            _is_valid_norm(length), F.transform(vector, lambda x: x / length)
        ),
    )


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that an array has exactly ``dimensions`` finite elements that are not all zero."""
    return (F.array_size(vector) == dimensions) & let(l2_norm(vector), _is_valid_norm)


def _is_valid_norm(length: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound rules out both.
    return (length > 0) & (length < float("inf"))
