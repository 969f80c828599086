"""Browser usage per client and day, from the session summary."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.days import is_valid_day, parse_day
from beaconframe.functions.usage import (
    boolean_mode,
    hours,
    row_searches,
    duration_seconds,
    deduplicate_search_counts,
    total,
)
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import evaluate_once
from beaconframe.operators.skew import Lookup
from beaconframe.plans.profile.enrollment import participants, extract_search_events
from beaconframe.runtime import new_scratch_path
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable
from beaconframe.sources.inputs import input_path, read_summary, read_uploads

CLIENT_DAY_KEY = ["client_id", "submission_date"]
SESSION_COLUMNS = (
    *CLIENT_DAY_KEY,
    "normalized_channel",
    "os",
    "is_default_browser",
    "subsession_length",
    "default_search_engine",
    "search_counts",
)
# The experiment uses summary partitions after FILED_AFTER, starting BASELINE_DAYS before first use.
FILED_AFTER = "20170101"
BASELINE_DAYS = 14

_FILING_COLUMNS = ("document_id", "submission_date_s3", "stored_at")


def select_recent_sessions(
    summary: DataFrame, filed_after: str = FILED_AFTER
) -> DataFrame:
    """Select the summary rows and columns the experiment uses; the filter and projection are pushed down."""
    return summary.filter(F.col("submission_date_s3") > filed_after).select(
        *SESSION_COLUMNS
    )


def get_partitioned_summary(
    spark: SparkSession, data_folder: str
) -> DayPartitionedTable:
    """Return the summary partitioned by ``submission_date_s3``, writing a scratch copy if it is unpartitioned."""
    summary = read_summary(spark, data_folder).select(
        *SESSION_COLUMNS, "submission_date_s3"
    )
    table = DayPartitionedTable(
        spark,
        input_path(data_folder, "main_summary"),
        summary.schema,
        "submission_date_s3",
    )
    if table.days():
        return table
    partitioned_copy = replace(table, path=new_scratch_path(spark, "summary"))
    partitioned_copy.write(summary, NO_FILE_LIMIT)
    return partitioned_copy


def dated_sessions(summary: DataFrame) -> DataFrame:
    """Keep rows with a client ID and a valid submission date, adding the parsed date as ``day``."""
    valid_sessions = summary.filter(
        F.isnotnull("client_id") & is_valid_day("submission_date")
    )
    return valid_sessions.withColumn("day", parse_day("submission_date"))


def filter_sessions_around_first_use(
    summary: DataFrame,
    first_uses: Lookup,
    days_before: int | None = BASELINE_DAYS,
    days_after: int | None = None,
) -> DataFrame:
    """Keep participant sessions in a window around first use and add ``relative_day``; None means unbounded."""
    relative_day = F.datediff(parse_day("submission_date"), "first_use")
    sessions = first_uses.join(summary.drop(*_FILING_COLUMNS)).withColumn(
        "relative_day", relative_day
    )
    if days_before is not None:
        sessions = sessions.filter(F.col("relative_day") >= -days_before)
    if days_after is not None:
        sessions = sessions.filter(F.col("relative_day") <= days_after)
    return sessions.filter(F.isnotnull("relative_day"))


def usage_aggregates(searches_column: str | None = None) -> list[Column]:
    """Return additive usage aggregates. ``searches_column`` names a precomputed ``row_searches`` column."""
    is_default = F.col("is_default_browser")
    return [
        F.count("*").alias("subsessions"),
        total(duration_seconds()).alias("seconds"),
        total(searches_column or row_searches()).alias("searches"),
        F.count_if(is_default).alias("default_true"),
        F.count_if(~is_default).alias("default_false"),
        F.count_if(is_default.isNull()).alias("default_unknown"),
    ]


def with_usage_metrics(totals: DataFrame) -> DataFrame:
    """Derive ``session_hours`` and ``is_default_browser`` from the ``usage_aggregates`` columns."""
    counts = map(F.col, ("default_true", "default_false", "default_unknown"))
    return totals.withColumns(
        {
            "session_hours": hours(F.col("seconds")),
            "is_default_browser": boolean_mode(*counts),
        }
    )


def log_usage_columns() -> dict[str, Column]:
    """Return ln(1 + x) of hours and searches from ``usage_aggregates``, so an outlier day can't dominate a mean."""
    metrics = {"hours": hours(F.col("seconds")), "searches": F.col("searches")}
    return {
        name: F.log1p(F.greatest(metric, F.lit(0))) for name, metric in metrics.items()
    }


def aggregate_usage_by_client_day(sessions: DataFrame) -> DataFrame:
    """Aggregate usage per client-day, taking the max settings struct so all settings come from one row."""
    settings = F.struct(
        F.col("normalized_channel").alias("channel"),
        "os",
        F.col("default_search_engine").alias("search_default"),
    )
    # max() on a struct forces a sort-based aggregation, which is cheaper without the array columns.
    with_searches = evaluate_once(sessions, "row_searches", row_searches())
    totals = with_searches.groupBy(CLIENT_DAY_KEY).agg(
        *usage_aggregates("row_searches"), F.max(settings).alias("settings")
    )
    return with_usage_metrics(totals).select("*", "settings.*").drop("settings")


def aggregate_searches_by_engine(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum searches by ``keys``, engine and source, keeping only positive totals."""
    entries = sessions.select(*keys, F.inline(deduplicate_search_counts()))
    return (
        entries.groupBy(*keys, "engine", "source")
        .agg(F.sum("count").alias("searches"))
        .filter("searches > 0")
    )


@folder_job
def summary_preview(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Preview arbitrary rows of the summary as the experiment reads it. The scan stops at the limit."""
    return select_recent_sessions(read_summary(spark, folder)).limit(rows)


@folder_job
def participant_summary_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's summary rows from two weeks before first use onwards."""
    first_uses = Lookup(
        participants(extract_search_events(read_uploads(spark, folder))), "client_id"
    )
    sessions = filter_sessions_around_first_use(
        select_recent_sessions(read_summary(spark, folder)), first_uses
    )
    return sessions.select("client_id", "min_date", *SESSION_COLUMNS[1:])


@folder_job
def summary_client_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline usage per client-day for all clients, regardless of enrollment."""
    return aggregate_usage_by_client_day(
        dated_sessions(read_summary(spark, folder))
    ).select(
        "client_id",
        F.col("submission_date").alias("date"),
        "subsessions",
        "session_hours",
        "searches",
        "default_true",
        "default_false",
        "default_unknown",
        "is_default_browser",
        "channel",
        "os",
        "search_default",
    )


@folder_job
def search_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested search counts into totals by client, day, engine and source."""
    totals = aggregate_searches_by_engine(
        dated_sessions(read_summary(spark, folder)), CLIENT_DAY_KEY
    )
    return totals.withColumnRenamed("submission_date", "date")
