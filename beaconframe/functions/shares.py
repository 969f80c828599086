"""Share-of-total expressions for aggregated reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_group_total(count_column: str, *group_keys: str) -> Column:
    """Return ``count_column`` as a fraction of its sum over rows with the same ``group_keys``.

    This uses a window function, so it is intended for data already aggregated to one row per label.
    """
    return F.col(count_column) / F.sum(count_column).over(
        Window.partitionBy(*group_keys)
    )
