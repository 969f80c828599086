"""Changes in browser usage around first use, measured pre/post and against a control group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.functions.days import format_day
from beaconframe.functions.usage import hours, total
from beaconframe.jobs import folder_job
from beaconframe.operators.bootstrap import bootstrap_mean_interval
from beaconframe.operators.running import ranked_values, value_at_rank
from beaconframe.operators.skew import Lookup
from beaconframe.plans.profile.enrollment import (
    aggregate_enrollment_by_client,
    participants,
    extract_search_events,
)
from beaconframe.plans.profile.sessions import (
    BASELINE_DAYS,
    dated_sessions,
    filter_sessions_around_first_use,
    usage_aggregates,
)
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_summary, read_uploads


def compute_pre_post_usage(
    summary: DataFrame, first_uses: DataFrame, period_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return active days, hours and searches over two equal periods for each client in ``first_uses``.

    The "before" period ends the day before ``first_use``, and the "after" period starts on ``first_use``.
    """
    clients = Lookup(first_uses, "client_id")
    periods = {"before": F.col("relative_day") < 0, "after": F.col("relative_day") >= 0}
    metrics = {
        **{
            f"days_{name}": F.count_if(in_period) for name, in_period in periods.items()
        },
        **{
            f"hours_{name}": hours(total(F.when(in_period, F.col("seconds"))))
            for name, in_period in periods.items()
        },
        **{
            f"searches_{name}": total(F.when(in_period, F.col("searches")))
            for name, in_period in periods.items()
        },
    }
    usage = (
        filter_sessions_around_first_use(summary, clients, period_days, period_days - 1)
        .groupBy("client_id", "relative_day")
        .agg(*usage_aggregates())
        .groupBy("client_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return clients.rows.join(usage, "client_id", "left").fillna(0, list(metrics))


def aggregate_usage_by_relative_day(
    summary: DataFrame, first_uses: DataFrame
) -> DataFrame:
    """Aggregate active participants' usage by day relative to first use, with exact medians."""
    sessions = filter_sessions_around_first_use(
        summary, Lookup(first_uses, "client_id")
    )
    client_days = sessions.groupBy("client_id", "relative_day").agg(*usage_aggregates())
    client_days = materialize(
        client_days.select("relative_day", "seconds", "searches", "default_true")
    )
    means = client_days.groupBy("relative_day").agg(
        F.count("*").alias("active_clients"),
        F.avg("searches").alias("mean_searches"),
        F.avg((F.col("default_true") > 0).cast("int")).alias("default_share"),
    )
    measures = ["seconds", "searches"]
    unpivoted = client_days.unpivot("relative_day", measures, "measure", "value")
    middle_values = value_at_rank("value", F.expr("(total + 1) div 2")), value_at_rank(
        "value", F.expr("total div 2 + 1")
    )
    medians = (
        ranked_values(unpivoted, ["relative_day", "measure"], "value")
        .groupBy("relative_day")
        .pivot("measure", measures)
        .agg((middle_values[0] + middle_values[1]).cast("double") / 2)
    )
    return means.join(medians, "relative_day").select(
        "relative_day",
        "active_clients",
        hours(F.col("seconds")).alias("median_hours"),
        F.col("searches").alias("median_searches"),
        "mean_searches",
        "default_share",
    )


def estimate_diff_in_diff(
    summary: DataFrame, events: DataFrame, period_days: int = BASELINE_DAYS
) -> DataFrame:
    """Estimate the difference-in-differences effect on searches per first-use date and channel.

    Controls sent neither ping type and count toward every first-use date in whose pre-period they were
    active. They aren't joined to those dates: a client-day's contribution to nearby dates depends only on
    the client's latest inactivity gap, so client-days are pre-aggregated by gap and only the totals are exploded.
    """
    client_window = Window.partitionBy("client_id")
    ordered_window = client_window.orderBy("active_day")
    active_days = (
        dated_sessions(summary)
        .groupBy("client_id", F.unix_date("day").alias("active_day"))
        .agg(*usage_aggregates(), F.min("normalized_channel").alias("channel"))
        .join(aggregate_enrollment_by_client(events), "client_id", "left")
        .filter(F.isnull("enrolled") | F.isnotnull("first_use"))
    )

    # An inactivity gap (``pause``) is a run of dates with no pre-period activity. It ends on an active day.
    active_day = F.col("active_day")
    day = F.col("day")
    earliest_day = active_day - period_days + 1
    gap_start = F.lag("active_day").over(ordered_window) + period_days + 1
    gap = F.when(
        F.isnull(gap_start) | (gap_start <= active_day),
        F.struct(gap_start.alias("first"), active_day.alias("last")),
    )
    latest_gap = F.last("pause", ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_gap_in_range = F.col("pause.last") >= earliest_day
    totals = (
        active_days.withColumns(
            {
                "channel": F.min("channel").over(client_window),
                "lapse": gap_start,
                "pause": gap,
            }
        )
        .withColumn("pause", latest_gap)
        .dropna(subset="channel")
        .groupBy(
            "channel",
            "first_use",
            "active_day",
            F.greatest("lapse", active_day + 1).alias("counted_from"),
            F.when(is_gap_in_range, F.greatest("pause.first", earliest_day)).alias(
                "paused_from"
            ),
            F.when(is_gap_in_range, F.col("pause.last")).alias("paused_to"),
        )
        .agg(
            F.count("*").alias("clients"),
            F.sum(F.col("searches").cast("double")).alias("searches"),
        )
    )

    searches = F.col("searches")
    is_control = F.isnull("first_use")
    change = F.when(day > active_day, -searches).when(
        day.between(F.col("paused_from"), F.col("paused_to")), 0.0
    )
    exploded = totals.withColumn(
        "day", F.explode(F.sequence(earliest_day, active_day + period_days))
    ).withColumns(
        {
            "change": change.otherwise(searches),
            "clients": F.when(day >= F.col("counted_from"), F.col("clients")),
        }
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    return (
        exploded.filter(is_control | (day == F.unix_date("first_use")))
        .groupBy("day", "channel")
        .agg(
            sum_if("clients", ~is_control).alias("participants"),
            sum_if("clients", is_control).alias("controls"),
            (sum_if("change", ~is_control) / sum_if("clients", ~is_control)).alias(
                "participant_change"
            ),
            (sum_if("change", is_control) / sum_if("clients", is_control)).alias(
                "control_change"
            ),
        )
        .filter("participants > 0 AND controls > 0")
        .withColumn("effect", F.col("participant_change") - F.col("control_change"))
        .withColumn("day", format_day(F.date_from_unix_date("day")))
        .withColumnRenamed("day", "min_date")
    )


def bootstrap_search_change(
    summary: DataFrame, first_uses: DataFrame, num_resamples: int = 1000
) -> DataFrame:
    """Estimate participants' mean change in log searches, with a 95% bootstrap confidence interval."""
    before, after = (
        F.log1p(F.greatest(f"searches_{period}", F.lit(0)))
        for period in ("before", "after")
    )
    changes = compute_pre_post_usage(summary, first_uses).select(
        (after - before).alias("change")
    )
    return bootstrap_mean_interval(changes, "change", num_resamples).toDF(
        "participants", "mean_change", "ci_low", "ci_high"
    )


def _read_first_uses(spark: SparkSession, folder: str) -> DataFrame:
    return participants(extract_search_events(read_uploads(spark, folder)))


@folder_job
def usage_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Report each participant's browsing and search activity in the two weeks before and after first use."""
    return compute_pre_post_usage(
        read_summary(spark, folder), _read_first_uses(spark, folder)
    ).drop("first_use")


@folder_job
def usage_by_relative_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report participants' daily usage relative to first use, aligned across all enrollment dates."""
    return aggregate_usage_by_relative_day(
        read_summary(spark, folder), _read_first_uses(spark, folder)
    )


@folder_job
def matched_control_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Report the add-on's effect on searches, compared with non-users on the same channel and dates."""
    return estimate_diff_in_diff(
        read_summary(spark, folder), extract_search_events(read_uploads(spark, folder))
    )


@folder_job
def effect_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Report a bootstrap confidence interval for the change in participants' searches after first use."""
    return bootstrap_search_change(
        read_summary(spark, folder), _read_first_uses(spark, folder)
    )
