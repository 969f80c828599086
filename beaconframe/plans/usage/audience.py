"""Exact and sketch-based active client counts, and weekly growth accounting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.functions.days import format_day, week_start, parse_day
from beaconframe.jobs import folder_job
from beaconframe.operators.activity import active_within, compute_activity_masks
from beaconframe.plans.profile.enrollment import (
    get_enrolled_clients,
    extract_search_events,
)
from beaconframe.plans.profile.sessions import dated_sessions
from beaconframe.runtime import as_struct, new_scratch_path
from beaconframe.sinks.tables import DayPartitionedTable, table_path
from beaconframe.sources.inputs import read_summary, read_uploads

MONTH_DAYS = 28
ROLLING_WINDOWS = {
    "daily_clients": 1,
    "weekly_clients": 7,
    "monthly_clients": MONTH_DAYS,
}

# A HyperLogLog sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_SCHEMA = "country string, clients binary, submission_date string"


def count_rolling_active_clients(summary: DataFrame) -> DataFrame:
    """Compute exact distinct client counts per channel over the rolling windows ending on each day."""
    sessions = dated_sessions(summary).withColumnRenamed(
        "normalized_channel", "channel"
    )
    return (
        compute_activity_masks(sessions, ["client_id", "channel"])
        .groupBy("day", "channel")
        .agg(
            *(
                F.count_if(active_within(days)).alias(name)
                for name, days in ROLLING_WINDOWS.items()
            )
        )
        .filter("daily_clients > 0")
        .select(format_day(F.col("day")).alias("date"), "channel", *ROLLING_WINDOWS)
    )


def compute_weekly_growth(summary: DataFrame, enrolled_clients: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed clients per week, with weeks starting on Monday.

    Active clients = previous week's active + new + returned - lapsed. No lapses are reported after
    the last week with data, but that week may itself be incomplete.
    """
    sessions = dated_sessions(summary).select(
        "client_id", week_start(F.col("day")).alias("week")
    )
    week = F.col("week")
    client_window = Window.partitionBy("client_id").orderBy("week")
    gap_days = F.datediff(week, F.lag(week).over(client_window))
    activity_status = (
        F.when(gap_days == 7, "retained")
        .when(gap_days > 7, "returned")
        .otherwise("new")
    )
    next_week = F.date_add(week, 7)
    lapse_week = F.nullif(next_week, F.lead(week).over(client_window))
    transition = F.col("move")
    return (
        sessions.distinct()
        .join(enrolled_clients, "client_id", "left")
        .fillna({"enrolled": False})
        .withColumns({"arrival": activity_status, "lapses_in": lapse_week})
        .selectExpr(
            "enrolled", "stack(2, week, arrival, lapses_in, 'lapsed') AS (week, move)"
        )
        .filter(week <= sessions.agg(F.max(week)).scalar())
        .groupBy(format_day(week).alias("week"), "enrolled")
        .agg(
            F.count_if(transition != "lapsed").alias("active_clients"),
            *(
                F.count_if(transition == name).alias(f"{name}_clients")
                for name in ("new", "retained", "returned", "lapsed")
            ),
        )
    )


def get_sketch_table(spark: SparkSession, base_path: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark,
        table_path(base_path, "active_client_sketches"),
        as_struct(_SKETCH_SCHEMA),
        "submission_date",
    )


def merge_into_sketches(table: DayPartitionedTable, summary: DataFrame) -> None:
    """Merge summary rows into the stored sketches by day and country, rewriting only affected partitions.

    Adding a client to a sketch is idempotent, so late-arriving or replayed rows can be merged at any time.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("client_id"), _SKETCH_BITS).alias("clients")
    sketches = dated_sessions(summary).groupBy("submission_date", "country").agg(sketch)
    if table.days():
        existing_sketches = table.read().join(
            summary.select("submission_date").distinct(), "submission_date", "left_semi"
        )
        merged_sketch = F.hll_union_agg("clients").alias("clients")
        sketches = (
            sketches.unionByName(existing_sketches)
            .groupBy("submission_date", "country")
            .agg(merged_sketch)
        )
    table.write(sketches)


def estimate_clients_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate active clients per country over an inclusive date range. Other partitions are pruned."""
    sketches_in_range = sketches.filter(
        F.col("submission_date").between(f"{start_date:%Y%m%d}", f"{end_date:%Y%m%d}")
    )
    return sketches_in_range.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients")
    )


def estimate_active_clients(
    sketches: DataFrame, window_days: int = MONTH_DAYS
) -> DataFrame:
    """Estimate daily and trailing-window active clients per country, using only the sketches."""
    day_offset = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(
            format_day(F.date_add(parse_day("submission_date"), day_offset)).alias(
                "date"
            ),
            "country",
        )
        .agg(
            F.max(F.when(day_offset == 0, F.hll_sketch_estimate("clients"))).alias(
                "daily_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("monthly_clients"),
        )
        .filter(F.isnotnull("daily_clients"))
    )


@folder_job
def active_clients_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and monthly active clients per release channel."""
    return count_rolling_active_clients(read_summary(spark, folder))


@folder_job
def client_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the weekly change in active clients, split by experiment enrollment."""
    return compute_weekly_growth(
        read_summary(spark, folder),
        get_enrolled_clients(extract_search_events(read_uploads(spark, folder))),
    )


@folder_job
def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and monthly active clients per country from stored daily HyperLogLog sketches."""
    table = get_sketch_table(spark, new_scratch_path(spark, "sketches"))
    merge_into_sketches(table, read_summary(spark, folder))
    return estimate_active_clients(table.read())
