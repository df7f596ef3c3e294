"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest buffered piece. A subset-sum table, stored as an integer
bitset, then selects the lengths that best fill the remaining space. Each task packs its own
partition through a bounded pool, so texts are tokenised once and tokens are never shuffled.
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payatlas.llm.batches import pieces, utf8
from payatlas.llm.tokens import WordEncoder, load_tokenizer_config

ID_TYPE = np.dtype("<u4")
SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary, "
    "pieces array<struct<doc_id:long, start:long, length:long, doc_tokens:long, offset:long>>"
)
_TOKENS_PER_BATCH = 2**19


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Piece":
        """Return a slice, copied so that a buffered piece does not keep the parent array alive."""
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
    pad_id: int = 0,
    max_slack: float = 0.01,
    pool_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document's ``text`` is tokenised and terminated with ``eos_id``, and every token belongs to
    exactly one piece. A document is split only if it exceeds ``capacity``, or to fill a sequence
    whose best subset leaves more than the ``max_slack`` fraction unused. Only a task's last
    sequence can therefore have more slack. ``ids`` holds little-endian uint32 values, padded to
    ``capacity`` unless their count is a power of two. Sequence ids are unique but not consecutive.

    A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null ``doc_id`` are
    packed normally, other columns are ignored, and empty input gives empty output. A task's output
    depends only on which rows are in its partition, so retries produce the same sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_config(tokenizer_path)
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenise(batches, WordEncoder(**tokenizer_config.value), eos_id)
        sequences = fill_sequences(
            documents, capacity, int(max_slack * capacity), pool_tokens
        )
        rows = (
            _build_sequence_row(sequence, capacity, pad_id) for sequence in sequences
        )
        while batch := list(islice(rows, _TOKENS_PER_BATCH // capacity + 1)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    return (
        docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with ``ids`` and ``ids_crc32``."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = expr(
        f"substring(ids, int(`offset` * {bytes_per_id} + 1), int(length * {bytes_per_id}))"
    )
    piece_columns = {"ids": piece_ids, "ids_crc32": crc32(piece_ids)}
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumns(
        piece_columns
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> list[int]:
    """Return the lengths whose sum is closest to ``target`` without exceeding it.

    ``length_counts`` contains ``(length, count)`` pairs in order of preference. Bit ``s`` of
    ``sums`` is set if some subset of the lengths seen so far adds up to ``s``.
    """
    sums, mask, history = 1, (2 << target) - 1, []
    for length, count in length_counts:
        history.append((length, sums))
        remaining = min(count, target // length)
        multiplier = 1
        while remaining:
            sums |= (sums << length * multiplier) & mask
            remaining -= multiplier
            multiplier = min(2 * multiplier, remaining)
        if sums >> target:
            break

    total, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def fill_sequences(
    documents: Iterable[Piece], capacity: int, slack: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, buffering about ``pool_tokens`` tokens at a time."""
    pool = _PiecePool()
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            pool.add(document.part(start, start + capacity))
            while pool.tokens > max(pool_tokens, capacity):
                yield pool.take_sequence(capacity, slack)
    while pool.tokens:
        yield pool.take_sequence(capacity, slack)


class _PiecePool:
    """Buffer of pieces that have not been packed yet, indexed by length."""

    def __init__(self) -> None:
        self.tokens = 0
        self._lengths: list[int] = []
        self._waiting: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._waiting:
            insort(self._lengths, length)
        self._waiting.setdefault(length, []).append(piece)
        self.tokens += length

    def take_sequence(self, capacity: int, slack: int) -> list[Piece]:
        longest = self._take(self._lengths[-1])
        remaining = capacity - len(longest.ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, remaining)]
        )
        selected = solve_subset_sum(
            ((size, len(self._waiting[size])) for size in candidate_lengths), remaining
        )
        sequence = [longest, *map(self._take, selected)]
        remaining -= sum(selected)
        if remaining > slack and self.tokens:
            # Every buffered piece exceeds the remaining space, or it would have been selected.
            piece_to_split = self._take(self._lengths[-1])
            sequence.append(piece_to_split.part(0, remaining))
            self.add(piece_to_split.part(remaining))
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            del (
                self._waiting[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return piece


def _tokenise(
    batches: Iterable[pa.RecordBatch], encoder: WordEncoder, eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], ID_TYPE)
    for batch in batches:
        for rows in pieces(batch["text"]):
            texts = [
                text.decode(errors="replace")
                for text in batch["text"][rows].to_pylist()
            ]
            for doc_id, ids in zip(
                batch["doc_id"][rows].to_pylist(), encoder.encode(texts)
            ):
                yield Piece(
                    doc_id, len(ids) + 1, 0, np.concatenate([ids, eos], dtype=ID_TYPE)
                )


def _build_sequence_row(sequence: list[Piece], capacity: int, pad_id: int) -> dict:
    piece_metadata, n_tokens = [], 0
    for piece in sequence:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, ID_TYPE
    )
    ids = b"".join([*(piece.ids for piece in sequence), padding])
    return {"n_tokens": n_tokens, "ids": ids, "pieces": piece_metadata}
