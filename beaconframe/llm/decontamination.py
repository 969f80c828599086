"""Detect and remove benchmark contamination in training documents, using only Spark SQL functions.

Texts are compared by word n-grams. A word is a run of ASCII letters, digits and non-ASCII characters, with
A-Z lowercased. Each document n-gram is hashed map-side and checked against a broadcast set of benchmark
n-gram hashes. Only the few candidates that pass are built as strings and verified by exact match.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.llm.tables import document_key, unique_column_name, sanitize_text
from beaconframe.operators.membership import MembershipFilter
from beaconframe.operators.skew import Lookup
from beaconframe.runtime import materialize_as_table

WINDOW_WORDS = 10

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index from benchmark n-grams (``windows``) to item ids, with their hashes and distinct lengths in words."""

    windows: Lookup
    hashes: MembershipFilter
    lengths: tuple[int, ...]

    @classmethod
    def of(
        cls, benchmark: DataFrame, window_words: int = WINDOW_WORDS
    ) -> "BenchmarkIndex":
        """Build an index from rows of ``(item_id, text)``.

        An item shorter than ``window_words`` yields one n-gram, or none if it has no words. Rows sharing
        an id are one item. N-grams from rows with a null id still match, but report no item id.
        """
        items_df = benchmark.select(
            F.col("item_id").cast("string"), _words().alias("words")
        )
        starts = F.explode(
            F.sequence(
                F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
            )
        )
        ngram = F.array_join(F.slice("words", F.col("start"), window_words), " ")
        ngrams_df = items_df.select("*", starts.alias("start")).select(
            "item_id", ngram.alias("window")
        )
        index_df = (
            ngrams_df.filter(F.col("window") != "")
            .groupBy("window")
            .agg(F.collect_set("item_id").alias("items"))
        )
        lookup = Lookup(index_df, "window")

        hashed_df = lookup.rows.select(
            F.transform(F.split("window", " "), lambda word: F.xxhash64(word)).alias(
                "hashes"
            )
        )
        lengths = sorted(
            row[0] for row in hashed_df.select(F.size("hashes")).distinct().collect()
        )
        hash_filter = MembershipFilter(hashed_df, _window_hash(F.lit(0), window_words))
        return cls(lookup, hash_filter, tuple(lengths) or (window_words,))


def remove_contaminated_spans(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``hit_words`` and ``items`` for every row. A null text has no words.

    ``hit_words`` holds the sorted, zero-based positions of all words covered by a benchmark n-gram.
    ``items`` holds the ids of the matching benchmark items, as sorted strings.
    """
    copies = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    return (
        _aggregate_hits(docs, index)
        .select("key.doc_id", "n_words", "hit_words", "items", copies)
        .drop("copy")
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the rows that contain no benchmark n-gram, unchanged."""
    key_col = unique_column_name(docs, "key")
    return docs.join(
        _materialize_contaminated(docs, index, F.col("key").alias(key_col)),
        document_key() == F.col(key_col),
        "left_anti",
    )


def cut_contaminated_spans(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other content."""
    key_col = unique_column_name(docs, "key")
    hits_col = unique_column_name(docs, "hit_words")
    hits_df = _materialize_contaminated(
        docs, index, F.col("key").alias(key_col), F.col("hit_words").alias(hits_col)
    )

    def remove_hit_words(words: Column) -> Column:
        clean_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), hits_col
        )
        return F.array_join(F.transform(clean_positions, lambda pos: words[pos]), "")

    leading_separators = F.regexp_extract(sanitize_text(), f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    # Bind the word array to a lambda argument so it is evaluated once instead of once per word.
    clean_text = F.concat(
        leading_separators, F.transform(F.array(words), remove_hit_words)[0]
    )
    joined_df = docs.join(hits_df, document_key() == F.col(key_col), "left")
    return joined_df.withColumn(
        "text", F.when(F.isnull(hits_col), F.col("text")).otherwise(clean_text)
    ).drop(key_col, hits_col)


def _words() -> Column:
    lowercased = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _window_hash(start: Column, length: int) -> Column:
    """Hash the n-gram at ``start``. Positions past the end of ``hashes`` are null and don't affect the result."""
    return F.xxhash64(*(F.get("hashes", start + offset) for offset in range(length)))


def _find_candidate_windows(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return a row with the text of each candidate n-gram, and a row marking the start of each document."""
    hashed_df = docs.select(
        document_key().alias("key"), _words().alias("words")
    ).select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    ngrams_df = hashed_df.select(
        "*", F.explode(F.lit(list(index.lengths))).alias("length")
    ).select("*", F.posexplode_outer("hashes").alias("start", "first_hash"))
    start = F.col("start")
    length = F.col("length")
    n_words = F.size("words")
    ngram_hash = F.coalesce(
        *(F.when(length == size, _window_hash(start, size)) for size in index.lengths)
    )
    is_candidate = F.col("may_occur") & (start + length <= n_words)
    is_document_start = (F.coalesce(start, F.lit(0)) == 0) & (
        length == index.lengths[0]
    )
    return (
        index.hashes.mark(ngrams_df, ngram_hash, "may_occur")
        .filter(is_candidate | is_document_start)
        .select(
            "key",
            "start",
            "length",
            n_words.cast("bigint").alias("n_words"),
            is_document_start.alias("opens_document"),
            F.when(
                is_candidate, F.array_join(F.slice("words", start + 1, length), " ")
            ).alias("window"),
        )
    )


def _aggregate_hits(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Aggregate verified matches into one row per distinct document, with its input row count in ``copies``."""
    verified_df = index.windows.join(
        materialize_as_table(_find_candidate_windows(docs, index)), "left"
    )
    hit_positions = F.when(
        F.isnotnull("items"), F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    return verified_df.groupBy("key", "n_words").agg(
        F.count_if("opens_document").alias("copies"),
        _sorted_union(hit_positions).alias("hit_words"),
        _sorted_union(F.col("items")).alias("items"),
    )


def _materialize_contaminated(
    docs: DataFrame, index: BenchmarkIndex, *columns: Column
) -> DataFrame:
    """Materialize the hits so Spark knows their size and can broadcast them if small, avoiding a text shuffle."""
    return materialize_as_table(
        _aggregate_hits(docs, index).filter(F.size("hit_words") > 0).select(*columns)
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
