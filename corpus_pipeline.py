"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
shared directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from beaconframe.llm.decontamination import BenchmarkIndex, drop_contaminated
from beaconframe.llm.mixing import mix_documents
from beaconframe.llm.quality_rules import fit_references, filter_by_quality
from beaconframe.llm.reports import export_token_ids, training_mix_config
from beaconframe.llm.simhash import SimHashConfig, drop_near_duplicates
from beaconframe.llm.tables import read_benchmark, read_documents
from beaconframe.runtime import materialize_as_table, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike prose in any language of the corpus."""
    return filter_by_quality(docs, fit_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return drop_contaminated(docs, BenchmarkIndex.of(read_benchmark(spark, sf_dir)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Repeated documents keep their IDs."""
    return mix_documents(docs, training_mix_config())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return an index of the documents they contain."""
    return export_token_ids(docs, new_scratch_path(spark, "token-ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
