"""Clock skew detection for reports that order or group by client time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.functions.days import MICROS_PER_MINUTE
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import read_json_fields
from beaconframe.operators.running import ranked_values, value_at_rank
from beaconframe.sources.inputs import read_uploads

SKEW_TOLERANCE_MINUTES = 30
# A single slow upload is not evidence of clock skew.
MIN_SLOW_PINGS = 3


def estimate_clock_offsets(
    uploads: DataFrame, tolerance_minutes: int = SKEW_TOLERANCE_MINUTES
) -> DataFrame:
    """Compute each client's minimum and lower median lag from ping creation to storage, in whole minutes.

    Lag is the clock offset plus the transit time, which can be weeks but is never negative.
    ``clock`` is therefore ``ahead`` if the median lag is negative beyond the tolerance, and ``behind``
    only if even the minimum lag exceeds the tolerance; otherwise it is ``plausible``.
    """
    lag = F.floor(
        (F.unix_micros("stored_at") - F.unix_micros("created")) / MICROS_PER_MINUTE
    )
    lags = (
        read_json_fields(uploads, [fields.CLIENT_ID, fields.CREATED])
        .select("client_id", lag.alias("lag"))
        .dropna()
    )
    is_behind = (F.col("least_lag_minutes") > tolerance_minutes) & (
        F.col("ping_count") >= MIN_SLOW_PINGS
    )
    clock_status = F.when(
        F.col("median_lag_minutes") < -tolerance_minutes, "ahead"
    ).when(is_behind, "behind")
    return (
        ranked_values(lags, ["client_id"], "lag")
        .groupBy("client_id")
        .agg(
            F.max("total").alias("ping_count"),
            F.min("lag").alias("least_lag_minutes"),
            value_at_rank("lag", F.expr("(total + 1) div 2")).alias(
                "median_lag_minutes"
            ),
        )
        .withColumn("clock", clock_status.otherwise("plausible"))
    )


@folder_job
def client_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each client's clock skew relative to the server's ingestion timestamps."""
    return estimate_clock_offsets(read_uploads(spark, folder))
