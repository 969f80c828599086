"""Readers for the text tables in a data folder, and shared column expressions for documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.sources.inputs import input_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, "documents"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items, which must not leak into the training data."""
    return spark.read.parquet(input_path(folder, "benchmark"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the binary (0 or 1) labels, which cover a subset of the documents."""
    return spark.read.parquet(input_path(folder, "labels"))


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return spark.read.parquet(input_path(folder, "conversations"))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a document join key that tolerates duplicate or null ids, since structs compare nulls as equal."""
    # Match the type of a key read back from storage. Otherwise a join would add a cast and lose its partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct so that their names cannot collide with temporary columns."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in df.columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
