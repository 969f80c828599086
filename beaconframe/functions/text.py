"""Lenient parsing of string columns: invalid values yield null or false instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def is_filled(text: Column) -> Column:
    """Return true for any non-null, non-empty string, including ``false``, ``0`` and whitespace."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_one_of(text: Column, *labels: str) -> Column:
    """Return whether ``text`` exactly matches one of ``labels``. Null input yields false."""
    return text.isNotNull() & text.isin(*labels)


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace as a bigint; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def partner_id(udid: Column, separator: str = "|") -> Column:
    """Extract the installation ID, the part of a partner UDID before the first ``separator``."""
    return F.substring_index(udid, separator, 1)


def nulls_last(*column_names: str) -> list[Column]:
    """Build struct fields that sort by the given columns with nulls last.

    Unlike a ranking window, ``min(struct(...))`` selects one row per group with partial aggregation
    before the shuffle. Structs sort nulls first, however, so each column is preceded by a null flag.
    """
    return [
        field
        for name in column_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
