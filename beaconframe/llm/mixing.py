"""Mix sources according to target weights, with exact word budgets.

Each document's sampling key is a hash of its id. A source is sampled in key order, for multiple epochs if
needed, until its budget is met. The sort is distributed: keys are uniform, so equal-width key ranges are
balanced, and a document's position is its range's offset plus a running sum within the range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconframe.llm.tables import row_struct, sanitize_text
from beaconframe.llm.words import WORD_PATTERN
from beaconframe.operators.running import with_global_rank
from beaconframe.operators.skew import Lookup
from beaconframe.runtime import materialize_as_table

_KEY_BITS = 63
# Ranges are hash-partitioned, so several per task are needed to spread a large source evenly.
_RANGES_PER_TASK = 8


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Settings that determine how many words to sample from each source.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code
    point order, nulls last); null or negative weights are treated as 0. The total budget is ``budget_share``
    times the corpus size. Each source is capped at ``max_epochs`` times its own size, and any excess is
    redistributed by weight. Changing ``seed`` draws a different sample.
    """

    weight: Column
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in ``source_rank`` order."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("source_rank") % len(weights)).cast("int"),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, ``taken`` and ``source``.

    ``taken`` is the sampled word count across all epochs, and sums to each source's rounded target. Null
    is treated as a regular source, and a null text has size 0. Duplicate rows are separate documents.
    """
    keyed_df = _add_sampling_keys(docs, config)
    budgeted_df = _add_range_offsets(keyed_df).join(
        _compute_range_budgets(keyed_df, config), ["group", "range"]
    )
    return budgeted_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        _sampled_word_count().alias("taken"),
        "group.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, repeating rows according to ``plan_mix`` and dropping those without words.

    The copy that crosses a source's budget is truncated after the last word that fits, and its
    ``n_chars`` column, if present, is updated to the new length.

    Order matters only within each source's cutoff range, where its budget runs out. As long as one row
    per source is small enough to broadcast, the texts in all other ranges are never shuffled.
    """
    keyed_df = _add_sampling_keys(docs, config, row_struct(docs).alias("document"))
    cutoffs_df = _compute_range_budgets(keyed_df, config).filter(
        F.col("unspent").between(0, F.col("range_size") - 1)
    )
    budgeted_df = Lookup(
        cutoffs_df.select(
            "group", "epochs", "unspent", F.col("range").alias("last_range")
        ),
        "group",
    ).join(keyed_df)
    in_last_range = F.col("range") == F.col("last_range")
    n_copies = F.col("epochs") + (F.col("range") < F.col("last_range")).cast("int")
    full_docs_df = budgeted_df.filter(~in_last_range).select(
        "document", "size", (n_copies * F.col("size")).alias("taken")
    )
    allocated_df = full_docs_df.union(
        _add_range_offsets(budgeted_df.filter(in_last_range)).select(
            "document", "size", _sampled_word_count()
        )
    )
    remaining = F.explode(
        F.when(F.col("taken") > 0, F.sequence("taken", F.lit(1), -F.col("size")))
    )
    copies_df = allocated_df.select("document", "size", remaining.alias("remaining"))

    prefix_pattern = F.format_string(
        rf"^(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{%s}}+", "remaining"
    )
    text = F.regexp_substr(sanitize_text("document.text"), prefix_pattern)
    truncated = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("remaining") < F.col("size"), truncated).otherwise(
        F.col("document")
    )
    return copies_df.select(document.alias("document")).select("document.*")


def _add_sampling_keys(
    docs: DataFrame, config: MixConfig, *extra_columns: Column
) -> DataFrame:
    """Compute each row's sampling ``key``, key ``range`` and ``size`` in words."""
    n_ranges = _RANGES_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), F.coalesce("doc_id", F.xxhash64("text"))), 1
    )
    return docs.select(
        "doc_id",
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("group"),
        F.shiftrightunsigned(key, _KEY_BITS - (n_ranges - 1).bit_length()).alias(
            "range"
        ),
        key.alias("key"),
        F.xxhash64("text").alias("tie"),
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        *extra_columns,
    )


def _compute_range_budgets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute, per range, its source's full ``epochs`` and the partial-epoch budget ``unspent`` at its start."""
    range_sizes_df = materialize_as_table(
        keyed_df.groupBy("group", "range").agg(F.sum("size").alias("size"))
    )
    offset = _preceding_size_sum(["group"], ["range"]).alias("offset")
    offsets_df = range_sizes_df.select(
        "group", "range", F.col("size").alias("range_size"), offset
    )
    budget = F.round("target").cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    budget_columns = {
        "epochs": F.call_function("div", budget, source_size),
        "unspent": budget % source_size - F.col("offset"),
    }
    return materialize_as_table(
        offsets_df.join(
            _allocate_source_targets(range_sizes_df, config), "group"
        ).withColumns(budget_columns)
    )


def _add_range_offsets(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.withColumn(
        "before", _preceding_size_sum(["group", "range"], ["key", "doc_id", "tie"])
    )


def _sampled_word_count() -> Column:
    partial_epoch_words = F.greatest(
        F.lit(0), F.least("size", F.col("unspent") - F.col("before"))
    )
    return F.col("epochs") * F.col("size") + partial_epoch_words


def _preceding_size_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def _allocate_source_targets(range_sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more hit their cap."""
    sources_df = _rank_sources(
        range_sizes_df.groupBy("group").agg(F.sum("size").alias("source_size"))
    )
    # Decimal sums don't depend on row order, so the targets are deterministic across reruns.
    weight = F.greatest(config.weight, F.lit(0)).cast("decimal(28, 12)")
    sources_df = materialize_as_table(
        sources_df.select("group", "source_size", weight.alias("weight"))
    )

    cap = F.col("source_size") * config.max_epochs
    allocation = F.lit(0.0)
    n_capped = -1
    while True:
        is_capped = cap <= allocation
        totals = sources_df.agg(
            F.count_if(is_capped).alias("exhausted"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, cap)).alias("given"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.exhausted <= n_capped or not totals.weight:
            return sources_df.select(
                "group",
                "source_size",
                F.least(cap.cast("double"), allocation).alias("target"),
            )
        remaining_budget = totals.size * config.budget_share - (totals.given or 0)
        allocation = (
            F.col("weight").cast("double")
            * float(remaining_budget)
            / float(totals.weight)
        )
        n_capped = totals.exhausted


def _rank_sources(sources_df: DataFrame) -> DataFrame:
    """Add ``source`` and ``source_rank``. The sort is distributed, as sources can be high-cardinality (web hosts)."""
    sort_keys_df = sources_df.withColumns(
        {"source": F.col("group.source"), "is_unnamed": F.isnull("group.source")}
    )
    return with_global_rank(sort_keys_df, "source_rank", ["is_unnamed", "source"])
