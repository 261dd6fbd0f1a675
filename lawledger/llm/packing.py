"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

A document's leading tokens fill whole sequences, and its remainder goes into a pool. Each further sequence starts
with the longest remainder, and a bitset subset-sum over the pooled lengths finds the multiset that best fills the
remaining capacity. Each task tokenizes and packs its own rows, so tokens are never shuffled.
"""

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lawledger.llm.frames import (
    split_batches_by_bytes,
    repartition_if_small,
    select_texts,
)
from lawledger.llm.tokens import TextTokenizer
from lawledger.operators.arrow_batches import limit_arrow_batch_size

_PIECES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)
_TOKENS_PER_BATCH = 2**20
_TEXT_BYTES_PER_BATCH = 4 * 2**20


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: TextTokenizer,
    capacity: int = 1024,
    separator: int = 0,
    max_slack: int = 8,
    pool_size: int = 16_384,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids (little-endian uint32).

    Each document is encoded as its token ids followed by `separator`; null or empty text yields only the separator,
    and duplicate rows are packed once per occurrence. Every token belongs to exactly one piece, and a sequence's
    pieces are contiguous from offset 0. If the best fit would leave more than `max_slack` positions unused, another
    remainder is split to fill the gap, so only the last sequence of each task can have more padding than that.
    A task buffers at most `pool_size` remainders at a time. Sequence ids are unique but not consecutive, and are
    stable across task retries.
    """
    if capacity < 1 or max_slack < 0 or pool_size < 2 * capacity:
        raise ValueError(
            "capacity must be positive, max_slack not negative, and pool_size at least twice the capacity"
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = tokenizer.encoder()
        separator_ids = np.array([separator], np.uint32)
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                ids = np.concatenate([encode(text or ""), separator_ids], dtype="<u4")
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            tokenize_batches(batches), capacity, max_slack, pool_size
        )
        indexed_sequences = enumerate(
            sequences, start=TaskContext.get().partitionId() << 32
        )
        for chunk in batched(indexed_sequences, max(1, _TOKENS_PER_BATCH // capacity)):
            rows = [
                row
                for sequence_id, pieces in chunk
                for row in _rows(sequence_id, pieces)
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=_PIECES_SCHEMA,
            )

    # Sort so that a task's output depends only on the rows in its partition, not on their order after a shuffle.
    rows = repartition_if_small(select_texts(documents)).sortWithinPartitions(
        "doc_id", "text"
    )
    return limit_arrow_batch_size(rows).mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into sequences, yielding the pieces of each."""
    pool = _RemainderPool()
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            # Copy the slice, since a view would keep the whole document in memory.
            pool.put(remainder._replace(ids=remainder.ids.copy()))
        if pool.size >= pool_size:
            while pool.tokens >= capacity:
                yield from pool.take_sequences(capacity, max_slack)
    while pool.size:
        yield from pool.take_sequences(capacity, max_slack)


def solve_subset_sum(
    lengths: Iterable[int], counts: Mapping[int, int], target: int
) -> Counter[int]:
    """Return the piece count per length whose total is closest to `target` without exceeding it.

    Earlier lengths are preferred. Bit s of `sums` is set if some subset of the pieces seen so far sums to s.
    The search stops at the first exact fit.
    """
    sums = 1
    target_mask = (2 << target) - 1
    steps = []
    for length in lengths:
        if sums >> target:
            break
        steps.append((length, sums))
        for _ in range(min(counts[length], target // length)):
            sums |= (sums << length) & target_mask
    remaining = sums.bit_length() - 1
    selected = Counter()
    for length, previous_sums in reversed(steps):
        while not previous_sums >> remaining & 1:
            remaining -= length
            selected[length] += 1
    return selected


class _RemainderPool:
    """A buffer of unpacked document remainders, indexed by length."""

    def __init__(self):
        self.size = self.tokens = 0
        self._lengths: list[int] = []
        self._counts: Counter[int] = Counter()
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def put(self, piece: Piece) -> None:
        length = len(piece.ids)
        if not self._counts[length]:
            insort(self._lengths, length)
        self._pieces[length].append(piece)
        self._count(length, 1)

    def take_sequences(self, capacity: int, max_slack: int) -> Iterator[list[Piece]]:
        """Yield the best-fit sequence for the longest piece, then repeat its length pattern while the pool allows."""
        longest = self._take(self._lengths[-1])
        available = capacity - len(longest.ids)
        pattern = solve_subset_sum(
            reversed(self._lengths[: bisect_right(self._lengths, available)]),
            self._counts,
            available,
        )
        sequence = [longest, *map(self._take, pattern.elements())]
        slack = available - sum(pattern.elements())
        if slack > max_slack and self.size:
            filler, remainder = self._take(self._lengths[-1]).cut(slack)
            self.put(remainder)
            yield [*sequence, filler]
            return
        yield sequence
        pattern[len(longest.ids)] += 1
        for _ in range(
            min(self._counts[length] // count for length, count in pattern.items())
        ):
            yield [self._take(length) for length in pattern.elements()]

    def _take(self, length: int) -> Piece:
        self._count(length, -1)
        if not self._counts[length]:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return self._pieces[length].pop()

    def _count(self, length: int, delta: int) -> None:
        self._counts[length] += delta
        self.size += delta
        self.tokens += delta * length


def _rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in pieces:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)
