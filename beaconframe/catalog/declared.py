"""Config-driven ping tables with arbitrary names, columns and sources."""

import hashlib
import re
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from beaconframe.catalog.kinds import PingKind, select_pings
from beaconframe.functions.crypto import PartnerKey
from beaconframe.operators.conversion import BOOLEAN, LONG, TEXT, ColumnSpec, caseless
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable, table_path

VALUE_TYPES = {"string": TEXT, "long": LONG, "boolean": BOOLEAN}

_SAFE_DIR_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}")


@dataclass(frozen=True)
class DeclaredTable:
    """A table with one row per ping that matches any of ``specs`` on doc type and test.

    Each distinct, case-sensitive column name becomes a column. Its value comes from the first of its
    specs that matches the ping, or is null if none does. Columns with conflicting types are stored as strings.
    """

    name: str
    specs: tuple[Row, ...]

    day_column: ClassVar[str] = "submission"
    max_files: ClassVar[int | None] = NO_FILE_LIMIT
    sender_column: ClassVar[str | None] = None

    def stored_names(self) -> dict[str, str]:
        """Map declared column names to stored names, resolving case-insensitive collisions with a hash suffix."""
        names, used_names = {}, {"", self.day_column}
        for declared_name in dict.fromkeys(spec.column_name for spec in self.specs):
            names[declared_name] = declared_name
            while caseless(names[declared_name]) in used_names:
                names[declared_name] += _hash_suffix(declared_name)
            used_names.add(caseless(names[declared_name]))
        return names

    def convert(self, uploads: DataFrame, key: PartnerKey | None = None) -> DataFrame:
        """Convert uploads to table rows, with the day partition column last."""
        sources = dict.fromkeys((spec.doc_type, spec.test_name) for spec in self.specs)
        kinds = {
            source: PingKind(str(index), *source)
            for index, source in enumerate(sources)
        }
        value_columns = {
            spec: ColumnSpec(
                f"_value{index}", spec.field_path, VALUE_TYPES[spec.value_type]
            )
            for index, spec in enumerate(self.specs)
        }

        def build_column(declared_name: str) -> Column:
            data_type = self._type_of(declared_name)
            expr = F.lit(None).cast(data_type)
            for spec in reversed(
                [spec for spec in self.specs if spec.column_name == declared_name]
            ):
                matches = kinds[spec.doc_type, spec.test_name].matches()
                expr = F.when(
                    matches, F.col(value_columns[spec].name).cast(data_type)
                ).otherwise(expr)
            return expr

        columns = (
            build_column(declared_name).alias(stored_name)
            for declared_name, stored_name in self.stored_names().items()
        )
        pings = select_pings(
            uploads, list(kinds.values()), list(value_columns.values()), key
        )
        return pings.select(*columns, F.col("submission_date").alias(self.day_column))

    def stored(self, spark: SparkSession, base_path: str) -> DayPartitionedTable:
        """Return the stored table. An unsafe directory name is reduced to alphanumerics and gets a hash suffix."""
        dir_name = self.name
        if not _SAFE_DIR_NAME_PATTERN.fullmatch(dir_name):
            dir_name = f"table_{re.sub('[^A-Za-z0-9]', '', dir_name)[:50]}{_hash_suffix(dir_name)}"
        columns = [
            StructField(stored_name, self._type_of(declared_name))
            for declared_name, stored_name in self.stored_names().items()
        ]
        schema = StructType(columns).add(self.day_column, TEXT)
        return DayPartitionedTable(
            spark, table_path(base_path, dir_name), schema, self.day_column
        )

    def _type_of(self, declared_name: str) -> DataType:
        types = {
            spec.value_type for spec in self.specs if spec.column_name == declared_name
        }
        return VALUE_TYPES[types.pop()] if len(types) == 1 else TEXT


def _hash_suffix(name: str) -> str:
    return f"_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
