"""Reports that run each operator on a full data folder with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.llm.chat_format import (
    compute_conversation_digests,
    format_conversations,
)
from beaconframe.llm.cross_entropy import cross_entropy_difference
from beaconframe.llm.decontamination import BenchmarkIndex, remove_contaminated_spans
from beaconframe.llm.mixing import MixConfig, plan_mix, round_robin_weights
from beaconframe.llm.pieces import resolve_tokenizer_path
from beaconframe.llm.quality_classifier import QualityClassifier
from beaconframe.llm.quality_rules import fit_references, evaluate_quality
from beaconframe.llm.secret_ledger import BASE_RULES, SecretLedger
from beaconframe.llm.simhash import find_near_duplicate_groups
from beaconframe.llm.tables import read_benchmark, read_documents, read_labels
from beaconframe.llm.token_counts import count_tokens
from beaconframe.llm.token_shards import read_token_shards, write_token_shards
from beaconframe.operators.skew import Lookup
from beaconframe.runtime import materialize_as_table, new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def training_mix_config() -> MixConfig:
    """Return a mix config with a corpus-sized word budget, round-robin source weights 1, 2, 3 and up to 3 epochs."""
    return MixConfig(round_robin_weights((1, 2, 3)), budget_share=1.0, max_epochs=3)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the quality rules for each document, using references fitted on the same corpus."""
    docs = read_documents(spark, folder)
    return evaluate_quality(docs, fit_references(docs))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, plus counts and a digest for the base rules."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    scan_results = ledger.scan(read_documents(spark, folder), ["doc_id"])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, folder),
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_folder),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def export_token_ids(
    docs: DataFrame, path: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write training shards, then read them back and return each document's offset, length and checksum."""
    write_token_shards(
        docs,
        path,
        resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_folder),
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = read_token_shards(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Export the token ids of all documents to a new scratch path under the shared folder."""
    return export_token_ids(
        read_documents(spark, folder),
        new_scratch_path(spark, "token-ids"),
        tokenizer_folder,
    )


def chat_export_digests(turns: DataFrame) -> DataFrame:
    """Format and materialise conversations, then compute each digest from the stored data."""
    return compute_conversation_digests(
        materialize_as_table(format_conversations(turns))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, folder), training_mix_config())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, and count and digest of matched items."""
    overlaps = remove_contaminated_spans(
        read_documents(spark, folder), BenchmarkIndex.of(read_benchmark(spark, folder))
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and score every document. One fold of labels is held out for evaluation."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    labels = (
        read_labels(spark, folder)
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    size_bucket = F.floor(F.log2("n_chars"))
    scores = QualityClassifier.fit(docs, labels, metadata=[size_bucket]).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's cross-entropy difference.

    The target corpus is the documents that are labelled high quality and not labelled toxic.
    """
    target_labels = read_labels(spark, folder).filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    target_lookup = Lookup(
        target_labels.select("doc_id", F.lit(True).alias("is_target")).distinct(),
        "doc_id",
    )
    docs = target_lookup.join(
        read_documents(spark, folder).select("doc_id", "text"), "left"
    )
    return cross_entropy_difference(docs, F.col("is_target"))
