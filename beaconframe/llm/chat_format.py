"""Render conversations as training text, with round-trip validation of every turn."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_partitions,
    slice_text_batches,
)
from beaconframe.operators.skew import Lookup
from beaconframe.runtime import as_struct

FORMATTED_SCHEMA = """
    conv_id bigint, section bigint, part int, text string, loss_spans array<struct<start: int, end: int>>
"""
DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""
PART_CHARS = 2**20

_SECTION_BITS = 10
_LAST_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 4096
_ESCAPE_SEQUENCE = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar ``(opener " " label ": " body closer "\\n")*``.

    In a label or body, a backslash escapes the next character, and an unescaped opener or closer is an
    error. Roles missing from ``labels`` use the role name as their label.
    """

    opener: str = "###"
    closer: str = "</turn>"
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse text into turns, left to right without backtracking. Return None if it is malformed."""
        turns, pos = [], 0
        while pos < len(rendered):
            match = self._turn_pattern.match(rendered, pos)
            if not match:
                return None
            turns.append(
                Turn(self._roles.get(match[1], unescape(match[1])), unescape(match[2]))
            )
            pos = match.end()
        return turns

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss spans: code point ranges of the bodies of ``trained_roles``."""
        turns = list(turns)
        rendered = []
        spans = []
        length = 0
        for turn in turns:
            label = self._first_faithful(
                self.labels.get(turn.role, turn.role),
                self._turn_text,
                Turn(turn.role, ""),
            )
            body = self._first_faithful(
                turn.text, lambda body, label=label: self._turn_text(label, body), turn
            )
            rendered.append(self._turn_text(label, body))
            length += len(rendered[-1])
            if turn.role in self.trained_roles:
                end = length - len(self.closer) - 1
                spans.append((end - len(body), end))
        text = "".join(rendered)
        if self.parse(text) != turns:
            raise ValueError(
                "turns that are sound by themselves run together under this template"
            )
        return text, spans

    def _turn_text(self, label: str, body: str = "") -> str:
        return f"{self.opener} {label}: {body}{self.closer}\n"

    def _first_faithful(
        self, content: str, render_turn: Callable[[str], str], expected_turn: Turn
    ) -> str:
        """Return the least-escaped form of ``content`` that round-trips to ``expected_turn``."""
        for candidate in self._spellings(content):
            if self.parse(render_turn(candidate)) == [expected_turn]:
                return candidate
        raise ValueError(
            f"this template can't express a turn of the role {expected_turn.role!r}"
        )

    def _spellings(self, content: str) -> Iterator[str]:
        yield content
        escaped = content.replace("\\", "\\\\")
        yield escaped
        # Put the backslash inside the delimiter so that tokenizers don't match it either.
        yield self._control_start.sub(r"\g<0>\\", escaped)
        yield "".join(f"\\{character}" for character in content)

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}

    @cached_property
    def _control_start(self) -> re.Pattern:
        delimiters = (self.opener, self.closer)
        return re.compile(
            "|".join(
                f"{re.escape(delim[0])}(?={re.escape(delim[1:])})"
                for delim in delimiters
            )
        )

    @cached_property
    def _turn_pattern(self) -> re.Pattern:
        def pattern_excluding(*delimiters: str) -> str:
            first_chars = re.escape("".join(delim[0] for delim in delimiters))
            return rf"((?:[^\\{first_chars}]++|\\.|(?!{'|'.join(map(re.escape, delimiters))})[^\\])*+)"

        label = pattern_excluding(self.opener, self.closer, ":")
        body = pattern_excluding(self.opener, self.closer)
        return re.compile(
            f"{re.escape(self.opener)} {label}: {body}{re.escape(self.closer)}\n",
            re.DOTALL,
        )


def unescape(content: str) -> str:
    return _ESCAPE_SEQUENCE.sub(r"\1", content)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` into ``FORMATTED_SCHEMA``.

    A typical conversation produces one row. Large ones are split to bound memory: each range of 1,024
    turn numbers is an independently processed section, which is split at turn boundaries into parts of
    about ``part_chars``. Concatenating the texts by section and part reconstructs the conversation.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are preserved.
    """
    turn_number = F.col("turn").cast("bigint")
    normalized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(
            F.shiftright(turn_number, _SECTION_BITS), F.lit(_LAST_SECTION)
        ).alias("section"),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    def render_sections(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for section_key, rows in groupby(sorted_rows, itemgetter(0, 1)):
            parts = _batch_by_size(
                (Turn(*row[3:]) for row in rows),
                lambda turn: sum(map(len, turn)) + 1,
                part_chars,
            )
            for part_index, part in enumerate(parts):
                yield *section_key, part_index, *template.render(part)

    sorted_df = normalized_df.repartition("conv_id", "section").sortWithinPartitions(
        normalized_df.columns
    )
    return _map_rows(
        sorted_df, render_sections, FORMATTED_SCHEMA, lambda row: len(row[3])
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Re-parse formatted text into ``DIGEST_SCHEMA`` rows, for auditing an export against its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. The loss columns cover
    the unescaped text inside the loss spans. Single-part conversations are hashed without repartitioning.
    Partial SHA-256 digests can't be merged, so each multipart conversation streams through a single task.
    """

    def digest_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(sorted_rows, itemgetter(0)):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in parts:
                if (turns := template.parse(text)) is None:
                    raise ValueError(
                        f"conversation {conv_id} is not in the template's grammar"
                    )
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def compute_digests(df: DataFrame) -> DataFrame:
        return _map_rows(
            df.select("conv_id", "text", "loss_spans"),
            digest_partition,
            DIGEST_SCHEMA,
            lambda row: 0,
        )

    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = formatted_df.select(
        F.struct("conv_id").alias("key"), *as_struct(FORMATTED_SCHEMA).names
    )
    multipart_keys = Lookup(
        keyed_df.groupBy("key").count().filter("count > 1").select("key"), "key"
    )
    multipart_df = multipart_keys.join(keyed_df, "left_semi").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "section", "part")
    return compute_digests(multipart_keys.join(keyed_df, "left_anti")).union(
        compute_digests(sorted_df)
    )


def _map_rows(
    df: DataFrame, func: Callable, schema: str, size_fn: Callable[[tuple], int]
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, buffering a few megabytes at a time."""
    column_names = as_struct(schema).names

    def process_partition(batches: Batches) -> Iterator[dict]:
        input_rows = (
            row
            for batch in slice_text_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for output_rows in _batch_by_size(
            func(input_rows),
            lambda row: size_fn(row) + SLICE_BYTES // _ROWS_PER_BATCH,
            SLICE_BYTES,
        ):
            yield dict(zip(column_names, zip(*output_rows)))

    return map_partitions(df, process_partition, schema)


def _batch_by_size(items: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
