"""Data quality checks for session summary errors that distort per-client metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.days import SECONDS_PER_DAY, is_valid_day
from beaconframe.functions.usage import (
    duration_seconds,
    deduplicate_search_counts,
    total,
)
from beaconframe.jobs import folder_job
from beaconframe.plans.profile.sessions import CLIENT_DAY_KEY, dated_sessions
from beaconframe.sources.inputs import read_summary


def count_errors_by_filing_day(summary: DataFrame) -> DataFrame:
    """Count total rows, duplicate documents and rows failing each check per partition date."""
    has_valid_day = is_valid_day("submission_date")
    length = F.col("subsession_length")
    error_conditions = {
        "no_client": F.isnull("client_id"),
        "bad_day": ~has_valid_day,
        "filed_late": (F.col("submission_date") < F.col("submission_date_s3"))
        & has_valid_day,
        "bad_length": length.isNull() | ~length.between(0, SECONDS_PER_DAY),
        "repeated_key": F.size(deduplicate_search_counts())
        < F.size(F.array_compact("search_counts")),
        "bad_count": F.exists(
            "search_counts.count", lambda count: count.isNull() | (count < 0)
        ),
    }
    return summary.groupBy("submission_date_s3").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("document_id")).alias("extra_copies"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
    )


def find_cloned_clients(summary: DataFrame) -> DataFrame:
    """Find clients with a day impossible for one machine: over 24 hours of usage or multiple operating systems."""
    sessions = dated_sessions(summary)
    is_suspect = (total(duration_seconds()) > SECONDS_PER_DAY) | (
        F.min("os") != F.max("os")
    )
    suspect_clients = (
        sessions.groupBy(CLIENT_DAY_KEY)
        .agg(F.count("*").alias("rows"), is_suspect.alias("suspect"))
        .groupBy("client_id")
        .agg(
            F.count_if("suspect").alias("suspect_days"),
            F.count("*").alias("active_days"),
            F.sum("rows").alias("row_count"),
            F.max("rows").alias("peak_rows"),
        )
        .filter("suspect_days > 0")
    )
    # Rescanning these few columns is cheaper than carrying them through the client-day shuffle.
    configs = sessions.select(
        "client_id", "os", "normalized_channel", "country"
    ).distinct()
    return suspect_clients.join(
        configs.groupBy("client_id").agg(F.count("*").alias("setups")), "client_id"
    ).withColumn("row_share", F.col("row_count") / sessions.agg(F.count("*")).scalar())


@folder_job
def summary_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each daily partition of the session summary."""
    return count_errors_by_filing_day(read_summary(spark, folder))


@folder_job
def cloned_client_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report client IDs that appear to be shared by multiple machines, with their share of summary rows."""
    return find_cloned_clients(read_summary(spark, folder))
