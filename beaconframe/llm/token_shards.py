"""Store a corpus as a single stream of token ids in Simple-8b encoded shard files.

``PATH/shards`` holds the files. Each file is a sequence of frames of whole documents. A frame consists of
``MAGIC``, the lengths of its eight sections, and the sections, all as little-endian 64-bit words:

1. the document ids, omitting leading nulls, and 2. the token count of each document,
3. the words and 4. block offsets of the packed ids, 5. and 6. the same for the escaped ids,
7. the number of escapes before each block, and 8. a CRC-32 of the preceding seven sections.

``PATH/index`` is a Parquet table of the frames and their stream offsets. It is written last and all
reads go through it, so files left by failed or duplicate task attempts are never read.
"""

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beaconframe.llm.pieces import PieceCache, Pieces
from beaconframe.llm.simple8b import PackedIds, PackedValues
from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import Batches, map_partitions, slice_text_batches
from beaconframe.llm.words import get_bytes_and_offsets
from beaconframe.operators.running import SUM, with_running_aggregate
from beaconframe.runtime import materialize_as_table
from beaconframe.sources import folders

MAGIC = b"S8BIDS01"
FRAMES_PER_FILE = 256

_FRAME_SCHEMA = (
    "task int, frame int, file string, offset bigint, n_bytes bigint, n_tokens bigint"
)
_NUM_SECTIONS = 8
_PIECES_PER_CALL = 256
_SPACE_PREFIXED_WORD_PATTERN = re.compile(r"[\x20\x09-\x0D]+[^\s\d]+")
_PIECE_SEPARATOR = " 0"
_PROBE_TEXT = (
    "It's  one,\ttwo. \n\n Three\u00a0 (4.50), don't é\u0301 ΟΔΟΣ. x.y,z! A-b/c\n"
)


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize every row, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a null id come first, and rows with duplicate
    ids are all written, ordered by a hash of their text. ``path`` must not already contain an index, and
    must be on a file system that PyArrow can access from the executors.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds token shards")
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
    folders.create(spark, f"{path}/shards")
    shards_uri = folders.qualify_path(spark, f"{path}/shards")

    # The order of exact duplicates doesn't matter, so the input partition id can split up a skewed group of them.
    sort_keys = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "tie": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumns(sort_keys)
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    frame_metadata = map_partitions(
        sorted_df,
        lambda batches: _write_frames(batches, encoder.value, shards_uri),
        _FRAME_SCHEMA,
    )
    frames = materialize_as_table(frame_metadata)
    index = with_running_aggregate(
        frames,
        "start",
        SUM,
        F.col("n_tokens"),
        keys=[],
        order=["frame"],
        block=F.col("task"),
    )
    index.fillna({"start": 0}).write.parquet(f"{path}/index")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""
    shards_uri = folders.qualify_path(spark, f"{path}/shards")
    index = spark.read.schema(f"{_FRAME_SCHEMA}, start bigint").parquet(f"{path}/index")
    # Each index row expands to megabytes of data, so Spark must not size these tasks by input bytes.
    repartitioned_index = index.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(
        repartitioned_index, lambda batches: _read_frames(batches, shards_uri), schema
    )


class TextEncoder:
    """Encodes each distinct piece once with ``tokenizers``. Each Python worker has its own instance and cache."""

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = np.uint32(end_id)
        self._memo: PieceCache[bytes] = PieceCache()
        _require_separable(_load_tokenizer(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text, both including end ids."""
        pieces = Pieces(texts)
        encoded = pa.array(
            self._memo.get(pieces.distinct, self._encode_pieces), pa.large_binary()
        )
        lengths = pieces.total_per_text(np.diff(get_bytes_and_offsets(encoded)[1]) // 4)
        ids = get_bytes_and_offsets(encoded.take(pieces.codes))[0].view("<u4")
        return np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = list(map(bytes.decode, pieces[start : start + _PIECES_PER_CALL]))
            encoded = self._encode_together(
                list(filter(_SPACE_PREFIXED_WORD_PATTERN.fullmatch, texts))
            )
            yield from (
                encoded[text] if text in encoded else self._ids_of(text).tobytes()
                for text in texts
            )

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode words as one digit-separated text, since each call's overhead costs as much as encoding a word.

        Return an empty dict unless the separator's token id marks exactly the end of each word.
        """
        ids = self._ids_of(_PIECE_SEPARATOR.join([*words, ""]))
        separator_ids = self._ids_of(_PIECE_SEPARATOR)
        ends = (
            np.flatnonzero(ids == separator_ids[0]).tolist()
            if len(separator_ids) == 1
            else []
        )
        if len(ends) != len(words):
            return {}
        id_bytes = ids.tobytes()
        return {
            word: id_bytes[4 * prev_end + 4 : 4 * end]
            for word, prev_end, end in zip(words, [-1, *ends], ends)
        }

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents. ``packed.unpack(start, stop)`` decodes any range of their token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    packed: PackedIds

    def to_bytes(self) -> bytes:
        slots = self.packed.slots
        escapes = self.packed.escapes
        sections = (
            self.doc_ids.drop_null().to_numpy(),
            self.lengths,
            slots.words,
            slots.block_offsets,
        )
        sections += (escapes.words, escapes.block_offsets, self.packed.escape_offsets)
        body = b"".join(section.astype("<u8").tobytes() for section in sections)
        return b"".join(
            (
                MAGIC,
                pack(f"<{_NUM_SECTIONS}Q", *map(len, sections), 1),
                body,
                pack("<Q", zlib.crc32(body)),
            )
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Frame":
        if not content.startswith(MAGIC):
            raise ValueError("not a frame of token ids")
        lengths, body = np.split(
            np.frombuffer(content, "<i8", offset=len(MAGIC)), [_NUM_SECTIONS]
        )
        if lengths.sum() != len(body) or zlib.crc32(body[:-1]) != body[-1]:
            raise ValueError("a frame of token ids is damaged")
        ids, counts, words, offsets, escape_words, escape_blocks, escape_offsets, _ = (
            np.split(body, np.cumsum(lengths[:-1]))
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(counts) - len(ids), pa.int64()), pa.array(ids)]
        )
        slots = PackedValues(words.view("<u8"), offsets)
        escapes = PackedValues(escape_words.view("<u8"), escape_blocks)
        return cls(doc_ids, counts, PackedIds(slots, escapes, escape_offsets))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _require_separable(tokenizer: Tokenizer) -> None:
    """Reject a tokenizer if encoding a probe text piece by piece gives different ids than encoding it whole."""
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    pieces = Pieces(pa.array([probe]))
    ids_per_piece = (
        tokenizer.encode(pieces.distinct[code].decode(), add_special_tokens=False).ids
        for code in pieces.codes
    )
    if (
        list(chain.from_iterable(ids_per_piece))
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(
            "this tokenizer joins words, or a word and its punctuation, into one token"
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_frames(
    batches: Batches, encoder: TextEncoder, shards_uri: str
) -> Iterator[dict]:
    file_system, folder = _resolve_file_system(shards_uri)
    partition_id = TaskContext.get().partitionId()
    slices = enumerate(slice_text_batches(batches))
    for first_slice in slices:
        file_name = f"{partition_id:06d}-{first_slice[0]:06d}-{uuid.uuid4().hex}.s8b"
        entries = []
        with file_system.open_output_stream(f"{folder}/{file_name}") as file:
            for frame_number, batch in chain(
                [first_slice], islice(slices, FRAMES_PER_FILE - 1)
            ):
                ids, lengths = encoder.encode(batch["text"])
                content = Frame(batch["doc_id"], lengths, PackedIds.of(ids)).to_bytes()
                entries.append(
                    (
                        partition_id,
                        frame_number,
                        file_name,
                        file.tell(),
                        len(content),
                        len(ids),
                    )
                )
                file.write(content)
        yield dict(
            zip(
                ("task", "frame", "file", "offset", "n_bytes", "n_tokens"),
                zip(*entries),
            )
        )


def _read_frames(batches: Batches, shards_uri: str) -> Iterator[dict]:
    file_system, folder = _resolve_file_system(shards_uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            frame = Frame.from_bytes(file.read_at(entry["n_bytes"], entry["offset"]))
        doc_offsets = np.r_[0, np.cumsum(frame.lengths)]
        ids = frame.packed.unpack(0, int(doc_offsets[-1])).astype("<u4", copy=False)
        buffers = [None, pa.py_buffer(4 * doc_offsets), pa.py_buffer(ids)]
        yield {
            "doc_id": frame.doc_ids,
            "start": entry["start"] + doc_offsets[:-1],
            "n_tokens": frame.lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(frame.lengths), buffers
            ),
        }
