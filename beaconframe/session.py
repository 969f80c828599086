"""Create Spark sessions, configured by spark-submit on a cluster and by this module in local mode."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The UI is disabled, so skip generating detailed plan descriptions.
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    # Use all cores even for small inputs and shuffles.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Capturing the call site of each column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without Hadoop's native library, the default manager spawns a process for every local rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName("beaconframe").master(f"local[{cores}]")
    return builder.config(map={**LOCAL_SETTINGS, **(settings or {})}).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the active session or the one configured by spark-submit, falling back to a local session."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        SparkSession.builder.getOrCreate() if is_spark_submit else get_local_session()
    )
