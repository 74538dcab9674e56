"""Pack tokenized documents into training sequences with Sum-of-Squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the
open windows (bins) at each fill level and places the next document so as to minimize the sum of the
squared counts. This keeps gaps of all sizes available, so most windows are filled exactly.

It is an online algorithm, so each partition is tokenized and packed as it is read, with no shuffle.
The output depends on row order, so pack a persisted table or persist the pieces before use.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from addonkeys.llm.tasks import Batches, map_batches
from addonkeys.llm.tokens import ID_TYPE, encoder

_INT_FIELDS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "padding",
)
_PIECE_TYPE = pa.struct(
    [*[(name, pa.int64()) for name in _INT_FIELDS], ("ids", pa.binary())]
)
_SEQUENCES_PER_BATCH = 256
_SEQUENCES_PER_PARTITION = 1 << 32
_NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> Piece:
        """Return the slice of this piece from token ``start`` to ``end`` (exclusive)."""
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    top_up: bool = True,
    by_word: bool = False,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``eos_id`` to each and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence, the sequence's ``padding``,
    and ``ids`` as little-endian 32-bit integers. Sequences whose length is a power of two are not padded.

    Long documents are split into full sequences and the remainder is packed. Open windows are
    flushed at the end of a partition, or when their count reaches ``max_open``; with ``top_up`` the
    emptiest are first split to fill the others. ``by_word`` is several times faster, and is
    correct for tokenizers that split on whitespace and discard it.

    Null or empty text yields the single token ``eos_id``. Each row is a separate document, even if
    its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Batches) -> Iterator[Piece]:
        for batch in batches:
            encoded_texts = encoder(tokenizer_broadcast.value, by_word).encode(
                batch["text"]
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded_texts):
                yield Piece(
                    doc_id, len(ids) // ID_TYPE.itemsize + 1, 0, ids + eos_bytes
                )

    def pack_partition(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        sequences = zip(
            count(first_id), pack(tokenize_batches(batches), capacity, top_up, max_open)
        )
        while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            rows = [
                row
                for sequence_id, pieces in chunk
                for row in _pieces_to_rows(sequence_id, pieces, capacity)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(ifnull(string(text), '')) AS text"
    )
    return map_batches(
        texts,
        pack_partition,
        ", ".join([*[f"{name} bigint" for name in _INT_FIELDS], "ids binary"]),
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate and pad the persisted pieces from :func:`pack_documents` into ``sequence_id, ids, piece_lengths``.

    Trainers can use ``piece_lengths`` to mask attention across document boundaries.
    """
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    return (
        pieces.groupBy("sequence_id", "padding")
        .agg(
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            f"aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) || unhex(repeat('{pad_hex}', padding)) AS ids",
            "pieces.length AS piece_lengths",
        )
    )


def pack(
    documents: Iterable[Piece], capacity: int, top_up: bool, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding each sequence as soon as it is full or flushed."""
    windows = OpenWindows(capacity)

    def flush_windows() -> Iterable[list[Piece]]:
        return (
            _top_up_windows(windows.take_all(), capacity)
            if top_up
            else windows.take_all()
        )

    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
        if windows.n_open >= max_open:
            yield from flush_windows()
    yield from flush_windows()


class OpenWindows:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._clear()

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece at the fill level that minimizes the sum of squares, preferring the fullest on ties.

        Returns the window if it is now full, otherwise None.
        """
        cost_deltas = (
            self._leaving[: self._capacity - piece.length + 1]
            + self._entering[piece.length :]
        )
        level = len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())
        window = self._at_level[level].pop() if level else []
        window.append(piece)
        if level:
            self._recount(level, -1)
        level += piece.length
        if level == self._capacity:
            return window
        self._at_level[level].append(window)
        self._recount(level, 1)
        return None

    def take_all(self) -> deque[list[Piece]]:
        """Remove and return all windows, fullest first."""
        windows = deque(
            window for level in reversed(self._at_level) for window in level
        )
        self._clear()
        return windows

    def _clear(self) -> None:
        self.n_open = 0
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(self._capacity)]
        # Change in the sum of squares when a window leaves or enters each fill level. Empty and full
        # windows are not counted.
        self._leaving = np.full(self._capacity + 1, _NO_WINDOW, np.int32)
        self._entering = np.ones(self._capacity + 1, np.int32)
        self._leaving[0] = self._entering[-1] = 0

    def _recount(self, level: int, delta: int) -> None:
        self.n_open += delta
        n_windows = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * n_windows if n_windows else _NO_WINDOW
        self._entering[level] = 1 + 2 * n_windows


def _top_up_windows(
    windows: deque[list[Piece]], capacity: int
) -> Iterator[list[Piece]]:
    """Fill the fullest windows with pieces split from the emptiest, leaving at most one partially filled."""
    donor_pieces: list[Piece] = []
    while windows:
        window = windows.popleft()
        free_space = capacity - sum(piece.length for piece in window)
        while free_space and (donor_pieces or windows):
            donor_pieces = donor_pieces or windows.pop()
            piece = donor_pieces.pop()
            if piece.length > free_space:
                donor_pieces.append(piece.part(free_space, piece.length))
            window.append(piece.part(0, free_space))
            free_space -= window[-1].length
        yield window
    if donor_pieces:
        yield donor_pieces


def _pieces_to_rows(
    sequence_id: int, pieces: list[Piece], capacity: int
) -> Iterator[tuple]:
    n_tokens = sum(piece.length for piece in pieces)
    padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    offset = 0
    for piece in pieces:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, padding, piece.ids
        offset += piece.length
