"""Daily drift in the distribution of client attributes relative to the previous week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import ALL_KINDS, select_client_pings
from beaconframe.functions.days import format_day, is_valid_day, parse_day
from beaconframe.functions.text import nulls_last
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import with_group_totals
from beaconframe.plans.quality.arrivals import BASELINE_WINDOW_DAYS
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_uploads

MONITORED_FIELDS = (
    fields.GEO,
    fields.LOCALE,
    fields.CHANNEL,
    fields.OS,
    fields.PARTNER_VERSION,
)


def compute_field_drift(uploads: DataFrame) -> DataFrame:
    """Measure distribution drift from the previous week for each ping kind, field and day.

    Shares are based on distinct clients per day and value, so one high-volume client can't skew them.
    ``distance`` is the total variation distance: the fraction that would have to change value for the
    distributions to match. ``top_value`` has the largest absolute change in share, given by ``top_change``.
    """
    field_names = [field.name for field in MONITORED_FIELDS]
    age, clients = F.col("age"), F.col("clients")
    value_counts = materialize(
        select_client_pings(
            uploads.filter(is_valid_day("submission_date")), ALL_KINDS, MONITORED_FIELDS
        )
        .unpivot(
            ["kind", "submission_date", "client_id"], field_names, "field", "value"
        )
        .groupBy("kind", "field", "value", "submission_date")
        .agg(F.count_distinct("client_id").alias("clients"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WINDOW_DAYS))))
        .withColumn("date", format_day(F.date_add(parse_day("submission_date"), age)))
        .groupBy(F.struct("kind", "field", "date").alias("mix"), "value")
        .agg(
            total(F.when(age == 0, clients)).alias("today"),
            total(F.when(age > 0, clients)).alias("earlier"),
        )
    )
    group_totals = F.sum("today").alias("client_values"), F.sum("earlier").alias(
        "baseline_values"
    )
    change = F.col("change")
    largest_change = F.min(F.struct(-F.abs(change), *nulls_last("value"), change))
    return (
        with_group_totals(value_counts, "mix", *group_totals)
        .filter("client_values > 0 AND baseline_values > 0")
        .withColumn(
            "change", F.expr("today / client_values - earlier / baseline_values")
        )
        .groupBy("mix.kind", "mix.field", "mix.date", "client_values")
        .agg(
            (F.sum(F.abs(change)) / 2).alias("distance"),
            largest_change["value"].alias("top_value"),
            largest_change["change"].alias("top_change"),
        )
    )


@folder_job
def ping_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift caused by a release, regional outage or broken field, even when daily volume looks normal."""
    return compute_field_drift(read_uploads(spark, folder))
