"""Inspect a subset of the raw ping store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import BROWSER, EXPERIMENT
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import read_json_fields
from beaconframe.plans.loads.daily import SAMPLE_DAY
from beaconframe.runtime import new_scratch_path
from beaconframe.sources.inputs import read_uploads
from beaconframe.sources.ping_store import PingStore


def summarize_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its parse status, client ID and active add-on count."""
    return read_json_fields(
        uploads, [fields.CLIENT_ID, fields.TEST, fields.ADDON_IDS]
    ).select(
        "document_id",
        "stored_at",
        "readable",
        "client_id",
        "test",
        F.array_size("addon_ids").alias("active_addons"),
    )


@folder_job
def ping_store_scan(
    spark: SparkSession,
    folder: str,
    doc_type: str = EXPERIMENT.doc_type,
    day: str = SAMPLE_DAY,
    app_name: str = BROWSER,
) -> DataFrame:
    """Write all uploads to a JSON store, then summarize those for one doc type, day and application."""
    store = PingStore(spark, new_scratch_path(spark, "store"))
    store.append(read_uploads(spark, folder))
    return summarize_uploads(store.fetch(doc_type, day, app_name))
