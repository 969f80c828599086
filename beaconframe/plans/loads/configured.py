"""Config-driven daily tables for additional experiments, declared as rows of column specs."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.declared import VALUE_TYPES, DeclaredTable
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import quoted_column
from beaconframe.plans.loads.daily import load_tables
from beaconframe.runtime import collect_bounded, create_empty_df, new_scratch_path
from beaconframe.sinks.tables import DayPartitionedTable
from beaconframe.sources.inputs import read_column_specs, read_uploads

MAX_DECLARED_COLUMNS = 100_000

_CELL_COUNT_SCHEMA = "table_name string, column_name string, submission string, cell_text string, cells bigint"


def parse_declared_tables(column_specs: DataFrame) -> list[DeclaredTable]:
    """Build table definitions from column specs, skipping columns of an unknown type."""
    valid_specs = column_specs.filter(F.col("value_type").isin(list(VALUE_TYPES)))
    specs_by_table: dict[str, list[Row]] = {}
    for spec in sorted(
        collect_bounded(valid_specs, MAX_DECLARED_COLUMNS, "declared columns"),
        key=lambda row: row.spec_id,
    ):
        specs_by_table.setdefault(spec.table_name, []).append(spec)
    return [DeclaredTable(name, tuple(specs)) for name, specs in specs_by_table.items()]


def load_declared_tables(
    uploads: DataFrame,
    column_specs: DataFrame,
    base: str,
    days: Collection[str] | None = None,
) -> dict[str, DayPartitionedTable]:
    """Overwrite the partitions for ``days`` (all by default) in every declared table."""
    return load_tables(parse_declared_tables(column_specs), uploads, base, days=days)


@folder_job
def configured_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all declared tables and return value counts per stored column and day."""
    tables = parse_declared_tables(read_column_specs(spark, folder))
    sinks = load_tables(
        tables, read_uploads(spark, folder), new_scratch_path(spark, "configured")
    )
    counts = (_count_cell_values(table, sinks[table.name].read()) for table in tables)
    return reduce(
        DataFrame.unionByName, counts, create_empty_df(spark, _CELL_COUNT_SCHEMA)
    )


def _count_cell_values(table: DeclaredTable, df: DataFrame) -> DataFrame:
    cells = [
        F.struct(
            F.lit(declared_name).alias("column_name"),
            quoted_column(stored_name).cast("string").alias("cell_text"),
        )
        for declared_name, stored_name in table.stored_names().items()
    ]
    return (
        df.select("submission", F.array(cells).alias("cells"))
        .select(F.lit(table.name).alias("table_name"), "submission", F.inline("cells"))
        .groupBy("table_name", "column_name", "submission", "cell_text")
        .agg(F.count("*").alias("cells"))
    )
