"""Suppression list that excludes erased senders' rows when a day is reloaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.operators.skew import Lookup
from beaconframe.sinks.tables import table_path
from beaconframe.sources import folders

_DIGEST_COLUMN = "sender_sha256"


@dataclass(frozen=True)
class ErasedSenders:
    """Suppression list for one ID ``column``. It stores SHA-256 digests to avoid retaining raw IDs."""

    spark: SparkSession
    base: str
    column: str

    def add(self, senders: DataFrame) -> None:
        digests = self._with_digest(senders).select(_DIGEST_COLUMN).dropna().distinct()
        digests.join(self._recorded(), _DIGEST_COLUMN, "left_anti").write.mode(
            "append"
        ).parquet(self._path)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to erased senders."""
        return self._joined(df, "left_semi")

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Filter out rows from erased senders. Rows with a null sender ID are kept."""
        return (
            self._joined(df, "left_anti")
            if folders.exists(self.spark, self._path)
            else df
        )

    @property
    def _path(self) -> str:
        return table_path(self.base, f"erased_{self.column}")

    def _recorded(self) -> DataFrame:
        return folders.read_parquet(self.spark, self._path, f"{_DIGEST_COLUMN} string")

    def _with_digest(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_DIGEST_COLUMN, F.sha2(self.column, 256))

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return (
            Lookup(self._recorded(), _DIGEST_COLUMN)
            .join(self._with_digest(df), how)
            .drop(_DIGEST_COLUMN)
        )
