"""Outcomes, click positions and timings of partner search box interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import labels
from beaconframe.catalog.tables import SEARCH_TABLE
from beaconframe.functions.days import export_day
from beaconframe.functions.text import empty_to_null
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.operators.running import ranked_values, value_at_rank
from beaconframe.sources.inputs import read_export_cells

TIME_MEASURES = ("selection_time", "final_result_list_show_time")
PERCENTILES = (50, 90, 99)


def box_uses(raw_export: DataFrame) -> DataFrame:
    """Convert the export to the search table, with a parsed ``date`` and ``partner_client_id`` (null if invalid)."""
    return SEARCH_TABLE.convert(raw_export).withColumns(
        {
            "date": export_day(F.col("date")),
            "partner_client_id": empty_to_null(F.col("client_id_partner")),
        }
    )


def aggregate_daily_outcomes(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("date", "entry_point").agg(
        F.count("*").alias("box_uses"),
        F.count_distinct("partner_client_id").alias("partner_ids"),
        F.count_if("is_search").alias("box_searches"),
        F.count_if("autocompleted").alias("autocompleted"),
        F.count_if("navigated_to_search_page").alias("to_search_page"),
        F.count_if("landed_on_inner_link").alias("inner_links"),
        F.count_if(F.col("num_partner_results_shown") == 0).alias("no_results"),
        total("count").alias("signals"),
    )


def compute_click_position_distribution(interactions: DataFrame) -> DataFrame:
    """Compute the click position distribution per selection source and number of results shown."""
    clicks = (
        interactions.withColumnRenamed("num_partner_results_shown", "results_shown")
        .filter(F.col("landing_type").isin(*labels.RESULT_SELECTION_TYPES))
        .filter("landing_position >= 0 AND results_shown >= 0")
    )
    click_count = F.col("copies")
    return ranked_values(
        clicks, ["selection_source", "results_shown"], "landing_position"
    ).select(
        "selection_source",
        "results_shown",
        "landing_position",
        click_count.alias("landings"),
        (click_count / F.col("total")).alias("share"),
        ((F.col("below") + click_count) / F.col("total")).alias("cumulative_share"),
    )


def compute_time_percentiles(interactions: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per time measure and entry point, ignoring negative values."""
    # Ranking reads the value counts twice. Spark reuses their shuffle after a generator, but not after unpivot.
    measures = (
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("ms"))
        for name in TIME_MEASURES
    )
    timings = interactions.select("entry_point", F.inline(F.array(*measures))).filter(
        "ms >= 0"
    )
    group_keys = ["measure", "entry_point"]
    return (
        ranked_values(timings, group_keys, "ms")
        .groupBy(group_keys)
        .agg(
            F.max("total").alias("value_count"),
            *(
                value_at_rank("ms", F.expr(f"({p} * total + 99) div 100")).alias(
                    f"p{p}"
                )
                for p in PERCENTILES
            ),
            F.max("ms").alias("max_ms"),
        )
    )


@folder_job
def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count search box outcomes per day and entry point."""
    return aggregate_daily_outcomes(box_uses(read_export_cells(spark, folder)))


@folder_job
def landing_position_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of click positions in the result list."""
    return compute_click_position_distribution(
        box_uses(read_export_cells(spark, folder))
    )


@folder_job
def search_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report percentiles of result display latency and time to selection, in milliseconds."""
    return compute_time_percentiles(box_uses(read_export_cells(spark, folder)))
