"""Register stored tables as temporary views so that analysts can query them in SQL."""

from pyspark.sql import SparkSession

from beaconframe.catalog.tables import PING_TABLES, SEARCH_TABLE
from beaconframe.plans.profile.build import PROFILE_NAME, get_profile_table
from beaconframe.plans.profile.update import get_keyed_profile_table
from beaconframe.plans.usage.audience import get_sketch_table
from beaconframe.plans.usage.client_state import get_client_state_table


def register_stored_tables(spark: SparkSession, base_path: str) -> list[str]:
    """Register each table under ``base_path`` as a temp view named after its directory, and return the names."""
    tables = {
        table.name: table.stored(spark, base_path)
        for table in (*PING_TABLES, SEARCH_TABLE)
    }
    tables |= {
        PROFILE_NAME: get_profile_table(spark, base_path),
        f"{PROFILE_NAME}_v2": get_keyed_profile_table(spark, base_path),
        "client_state": get_client_state_table(spark, base_path),
        "active_client_sketches": get_sketch_table(spark, base_path),
    }
    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
    return list(tables)
