"""Incremental secret scanning across all file versions. Each distinct text is scanned only once per rule.

Texts are content-addressed by SHA-256 (the ``blob`` column). The ledger records which blobs have been
scanned with which rule versions, along with the match offsets. It never stores text or secrets.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.llm.tables import sanitize_text
from beaconframe.operators.skew import salted_join
from beaconframe.runtime import materialize_as_table
from beaconframe.sources import folders

_MATCHES_TYPE = "array<struct<rule_version: string, start: int, end: int>>"
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, matches {_MATCHES_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose capture ``group`` is the secret. The group must end where the match ends.

    Matches are leftmost and non-overlapping. A match whose secret is shorter than ``min_length`` is
    dropped, but still consumes its input. A finding spans only the secret by default. With
    ``whole_match`` it spans the full match, including, for example, the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Return an id hashed from the rule definition, so a modified rule never reuses stale ledger entries."""
        prefix = "whole:" if self.whole_match else ""
        definition = f"{prefix}{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        16,
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table with one row per blob per scan.

    Each row stores its rule versions together with their matches, so scans are resumable and idempotent:
    an interrupted scan leaves only valid rows, the next scan finishes the work, and duplicate rows do not
    affect the results.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        return folders.read_parquet(self.spark, self.path, LEDGER_SCHEMA)

    def scan(
        self,
        versions: DataFrame,
        key_columns: Sequence[str],
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Run the scans missing from the ledger and return the key columns, ``blob`` and ``findings`` for every row.

        ``key_columns`` identify a file version, for example by path and commit, and ``text`` is its content.
        Keys may be null or duplicated; null text is treated as empty. Findings are ``(kind, start, end)``
        with zero-based, end-exclusive code point offsets, sorted by start and then by position in ``rules``.
        """
        texts = versions.select(
            F.struct(*key_columns).alias("version"), sanitize_text().alias("text")
        )
        hashed_texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
        manifest = materialize_as_table(hashed_texts.select("version", "blob"))
        pending_blobs = materialize_as_table(self._unseen(manifest, rules))
        if not pending_blobs.isEmpty():
            pending_texts = hashed_texts.withColumn(
                "holder", F.xxhash64("version")
            ).join(pending_blobs, ["blob", "holder"])
            matches = F.flatten(
                F.array_compact(F.array(*map(_find_matches_if_unscanned, rules)))
            )
            entries = pending_texts.select(
                "blob", "rule_versions", matches.cast(_MATCHES_TYPE).alias("matches")
            )
            entries.write.mode("append").parquet(self.path)
        scan_results = salted_join(manifest, self._findings(rules), "blob", "left")
        return scan_results.select(
            "version.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def _unseen(self, manifest: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's pending rule versions and ``holder``, the hash of the file version to read it from.

        Including ``holder`` in the join key avoids skew when a blob has many duplicates.
        """
        blobs = manifest.groupBy("blob").agg(
            F.min(F.xxhash64("version")).alias("holder")
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
        )
        blob_rules = blobs.join(scanned, "blob", "left").select(
            "blob", "holder", pending_rules.alias("rule_versions")
        )
        return blob_rules.filter(F.size("rule_versions") > 0)

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return one row of findings for each blob that matched any of the given rule versions."""
        rule_position = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        ).cast("int")
        matches = (
            self.entries()
            .select("blob", F.inline("matches"))
            .withColumn("place", rule_position)
            .filter("place > 0")
        )
        kinds = F.lit([rule.kind for rule in rules])

        def build_finding(match: Column) -> Column:
            kind = F.element_at(kinds, match["place"]).alias("kind")
            return F.struct(
                kind, match["start"].alias("start"), match["end"].alias("end")
            )

        sorted_matches = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
        return matches.groupBy("blob").agg(
            F.transform(sorted_matches, build_finding).alias("findings")
        )


def _find_matches_if_unscanned(rule: SecretRule) -> Column:
    """Return the rule's match spans, or null if the rule is not pending or the pattern does not match.

    Spark has no function for the offsets of all matches, so they are computed as prefix sums of the gap
    and match lengths.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    end_offsets = _prefix_sums(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.whole_match else secret),
        )

    def build_span(end: Column, length: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            (end - length).alias("start"),
            end.alias("end"),
        )

    lengths = F.zip_with(
        matches, F.regexp_extract_all(text, pattern, rule.group), get_span_length
    )
    valid_spans = F.filter(
        F.zip_with(end_offsets, lengths, build_span),
        lambda span: span["start"].isNotNull(),
    )
    return F.when(
        F.array_contains("rule_versions", rule.version) & text.rlike(rule.pattern),
        valid_spans,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(n log n) by doubling the stride. Appending to an array of sums would be O(n^2)."""

    def add_stride(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    strides = F.expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return F.aggregate(strides, values, add_stride)
