"""Browser usage metrics computed from the session summary."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Fast path: almost all arrays are short and have unique keys, which is cheaper to check than to deduplicate.
# The rest are sorted to make duplicates adjacent, which stays O(n log n) even with hundreds of entries.
# The outer transform only binds the sorted array to a variable so that it is evaluated once.
_DEDUPLICATE_SEARCH_COUNTS_SQL = """
    CASE
        WHEN search_counts IS NULL OR size(search_counts) < 2 OR size(search_counts) < 16
            AND size(array_distinct(arrays_zip(search_counts.engine, search_counts.source))) = size(search_counts)
        THEN array_compact(search_counts)
        ELSE transform(
            array(sort_array(transform(
                array_compact(search_counts),
                (entry, place) -> struct(entry.engine, entry.source, place, entry AS listed)
            )).listed),
            ordered -> filter(ordered, (entry, place) -> NOT (
                place + 1 < size(ordered)
                AND entry.engine <=> get(ordered, place + 1).engine
                AND entry.source <=> get(ordered, place + 1).source
            ))
        )[0]
    END
"""


def deduplicate_search_counts() -> Column:
    """Drop null elements from ``search_counts`` and keep the last entry per engine and source."""
    return F.expr(_DEDUPLICATE_SEARCH_COUNTS_SQL)


def row_searches() -> Column:
    """Sum a row's deduplicated search counts, treating a null count or array as 0."""
    return F.expr(
        f"coalesce(aggregate({_DEDUPLICATE_SEARCH_COUNTS_SQL}, 0L, (sum, entry) -> sum + coalesce(entry.count, 0)), 0)"
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def duration_seconds() -> Column:
    """Return ``subsession_length`` as a decimal, because extreme outliers could overflow a 64-bit sum."""
    return F.col("subsession_length").cast("decimal(38, 0)")


def hours(seconds: Column) -> Column:
    """Convert seconds to hours. Sum whole seconds before converting so that totals don't depend on row order."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def boolean_mode(true_count: Column, false_count: Column, null_count: Column) -> Column:
    """Return the most frequent of true, false and null, breaking ties in that order.

    Spark's ``mode`` ignores nulls, so it would report a value even when most rows have none.
    """
    return F.when(true_count >= F.greatest(false_count, null_count), True).when(
        false_count >= null_count, False
    )
