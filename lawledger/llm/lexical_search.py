"""Exact top-k BM25 search with integer arithmetic over a k2-treap index.

Each task splits its input documents into shards and encodes each shard's term-document matrix as a treap of impact
scores, so neither text nor postings are shuffled. A search aggregates document frequencies for the query terms only,
joins size-bounded blocks of query items with every shard, and merges the top-k hits from each task.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    ln,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    translate,
)

from lawledger.llm.frames import (
    split_batches_by_bytes,
    frees_scratch,
    lengths_to_offsets,
    hint_join_by_bytes,
    repartition_if_small,
    select_texts,
)
from lawledger.llm.k2_treap import TopKSearch, K2Treap
from lawledger.sources.scratch import materialize, materialize_with_metrics, new_folder

# A term is a run of ASCII alphanumeric and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CASE_FOLD_TABLE = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else 0 for byte in range(256)
).lower()

# Maximum text size and document count per shard, and the approximate size of the terms in a query block.
SHARD_BYTES = 10 * 2**20
SHARD_DOCUMENTS = 2**14
BLOCK_BYTES = 4 * 2**20
MAX_BROADCAST_BLOCKS = 8
_SHARDS_PER_GROUP = 16
# Queries share one treap traversal while their term count times the shard's document count stays below this limit.
_CELLS_PER_BATCH = 2**22
_SHARD_SCHEMA = "n_documents bigint, doc_ids array<bigint>, terms array<string>, frequencies array<bigint>, treap binary"
# By default, Parquet writes at least 100 shards per row group, and a reader would load them all into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with k1 in tenths and b in percent. Floor division keeps scores reproducible across machines.

    For a corpus of N documents and L total terms, a document with n terms has length norm m = 100 - b + b * n * N / L.
    A term with term frequency tf has impact 10^9 * tf / (1000 * tf + k1 * m), and a term with document frequency df has
    IDF weight 1000 * ln((2 * N + 2) / (2 * df + 1)). The score sums weight * impact over a query's distinct terms.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"Out of range: {self}")

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        scaled_lengths = (
            self.b_percent * n_documents * doc_lengths.astype(object) // n_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def build_index(
    documents: DataFrame, folder: str, scoring: Bm25 | None = None
) -> DataFrame:
    """Index the (doc_id, text) rows into a new Parquet folder and return the index for `search_index`.

    Rows with a null doc_id, null text or no terms are skipped. Rows are not deduplicated, so each duplicate is counted
    and returned as a separate document. Texts are never truncated. Other columns are ignored.
    """
    scoring = scoring or Bm25()
    texts = repartition_if_small(select_texts(documents)).dropna()

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches):
            *_, doc_lengths = _tokenize_terms(shard["text"])
            yield pa.record_batch(
                {
                    "n_documents": [np.count_nonzero(doc_lengths)],
                    "n_terms": [doc_lengths.sum()],
                }
            )

    corpus_stats = tuple(
        texts.select("text")
        .mapInArrow(compute_shard_stats, "n_documents bigint, n_terms bigint")
        .groupBy()
        .sum()
        .first()
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches):
            yield from _index_shard(shard, scoring, *corpus_stats)

    shards = texts.mapInArrow(index_partition, _SHARD_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(folder)
    return documents.sparkSession.read.schema(shards.schema).parquet(folder)


def search_index(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return item_id, 1-based rank, doc_id and score of the top k documents for each query item (item_id, text).

    Only positive scores are returned, and ties are broken by ascending doc_id. An item whose text is null, empty or
    entirely out of vocabulary returns no rows, as does an empty index. Rows that share an item_id, including null, are
    merged into one query with the union of their terms. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_shards, n_documents = index.agg(
        count("*"), coalesce(F.sum("n_documents"), lit(0))
    ).first()
    text = make_valid_utf8(col("text").cast("string"))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    query_terms, metrics = materialize_with_metrics(
        items.select(
            "item_id",
            explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term"),
        ).distinct(),
        bytes=expr("coalesce(sum(octet_length(concat_ws('', item_id, term)) + 48), 0)"),
    )
    idf_weights = (
        index.select(inline(arrays_zip("terms", "frequencies")).alias("term", "df"))
        .join(
            hint_join_by_bytes(query_terms.select("term"), metrics["bytes"]),
            "term",
            "left_semi",
        )
        .groupBy("term")
        .agg(
            floor(1000 * ln((2 * n_documents + 2) / (2 * F.sum("df") + 1))).alias(
                "weight"
            )
        )
        .where("weight > 0")
    )
    n_blocks = max(math.ceil(metrics["bytes"] / BLOCK_BYTES), 1)
    query_blocks = materialize(
        query_terms.join(hint_join_by_bytes(idf_weights, metrics["bytes"]), "term")
        .groupBy(pmod(F.hash("item_id"), lit(n_blocks)).alias("block"))
        .agg(
            sort_array(collect_list(struct("item_id", "term", "weight"))).alias("asked")
        )
    )
    hits_schema = f"item_id {query_terms.dtypes[0][1]}, doc_id bigint, score bigint"
    hits = _join_shards_with_blocks(index, n_shards, query_blocks, n_blocks).mapInArrow(
        partial(_search_tiles, k=k), hits_schema
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )


@frees_scratch
def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25 | None = None
) -> DataFrame:
    """Run `build_index` and `search_index` on a temporary index that is cleaned up afterwards."""
    return search_index(
        build_index(documents, new_folder(documents.sparkSession, "index"), scoring),
        items,
        k,
    )


class _TopKAccumulator:
    """Track a task's top k documents per item in a query block. The k-th score is the next shard's pruning threshold."""

    def __init__(self, query_terms: pa.StructArray, k: int):
        encoded_ids = pc.dictionary_encode(
            query_terms.field("item_id"), null_encoding="encode"
        )
        self._item_ids = encoded_ids.dictionary
        self._item_of_term = encoded_ids.indices.to_numpy()
        self._terms = query_terms.field("term")
        self._weights = query_terms.field("weight").to_numpy()
        self._k, self._floors = k, np.ones(len(self._item_ids), np.int64)
        self._leaders = np.empty((3, 0), np.int64)

    def take_in(
        self, treap: K2Treap, vocabulary: pa.Array, doc_ids: np.ndarray
    ) -> None:
        term_rows = (
            pc.index_in(self._terms, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(term_rows >= 0)
        items, term_offsets, query_ids = np.unique(
            self._item_of_term[in_vocab], return_index=True, return_inverse=True
        )
        _, batch_starts = np.unique(
            term_offsets * treap.width // _CELLS_PER_BATCH, return_index=True
        )
        candidates = [self._leaders]
        for start, stop in pairwise([*batch_starts, len(items)]):
            batch = slice(*np.searchsorted(query_ids, [start, stop]))
            search = TopKSearch(
                treap,
                query_ids[batch] - start,
                term_rows[in_vocab[batch]],
                self._weights[in_vocab[batch]],
            )
            hit_queries, doc_columns, scores = search.best_columns(
                self._k, self._floors[items[start:stop]]
            )
            candidates.append(
                self._best_of(
                    np.array([items[start + hit_queries], doc_ids[doc_columns], scores])
                )
            )
        self._leaders = self._best_of(np.hstack(candidates))

    def hits(self) -> pa.RecordBatch:
        items, doc_ids, scores = self._leaders
        return pa.record_batch(
            {"item_id": self._item_ids.take(items), "doc_id": doc_ids, "score": scores}
        )

    def _best_of(self, hits: np.ndarray) -> np.ndarray:
        items, _, scores = hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = 1 + np.arange(len(items)) - np.searchsorted(items, items)
        self._floors[items[ranks == self._k]] = scores[ranks == self._k]
        return hits[:, ranks <= self._k]


def _search_tiles(tiles: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield a partition's hits, keeping at most MAX_BROADCAST_BLOCKS accumulators and flushing the oldest when full.

    With more blocks than that, the input arrives ordered by block, so eviction never loses a pruning threshold.
    """
    accumulators: dict[int, _TopKAccumulator] = {}
    for batch in tiles:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            if block_id not in accumulators:
                if accumulators and len(accumulators) >= MAX_BROADCAST_BLOCKS:
                    yield accumulators.pop(next(iter(accumulators))).hits()
                accumulators[block_id] = _TopKAccumulator(
                    pa.concat_arrays([batch["asked"][row].values]), k
                )
            treap = K2Treap.from_bytes(batch["treap"][row].as_buffer())
            accumulators[block_id].take_in(
                treap,
                batch["terms"][row].values,
                batch["doc_ids"][row].values.to_numpy(),
            )
    yield from (accumulator.hits() for accumulator in accumulators.values())


def _join_shards_with_blocks(
    index: DataFrame, n_shards: int, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Cross join shards with query blocks, broadcasting the blocks if few, else using a salted sort-merge join."""
    shards = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    if n_blocks <= MAX_BROADCAST_BLOCKS:
        tiles = shards.join(broadcast(blocks), "block")
    else:
        n_salts = n_shards // _SHARDS_PER_GROUP + 1
        salted_shards = shards.withColumn("lane", pmod(F.hash("shard"), lit(n_salts)))
        replicated_blocks = blocks.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        tiles = salted_shards.join(replicated_blocks.hint("merge"), ["block", "lane"])
    return tiles.select("block", "asked", "doc_ids", "terms", "treap")


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", SHARD_BYTES):
        yield from (
            batch.slice(start, SHARD_DOCUMENTS)
            for start in range(0, len(batch), SHARD_DOCUMENTS)
        )


def _tokenize_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the case-folded bytes with separators zeroed, each term's byte length, and each text's term count."""
    raw_texts = texts.cast(pa.binary()).to_pylist()
    folded_bytes = np.frombuffer(
        b"\0".join([b"", *raw_texts, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    starts, stops = np.flatnonzero(np.diff(folded_bytes > 0)).reshape(-1, 2).T
    text_offsets = lengths_to_offsets([len(raw_text) + 1 for raw_text in raw_texts])
    return folded_bytes, stops - starts, np.diff(np.searchsorted(starts, text_offsets))


def _index_shard(
    shard: pa.RecordBatch, scoring: Bm25, n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's index row, or nothing if the shard has no terms.

    Sorting documents by length and terms by document frequency puts similar impacts in the same treap cell, which
    keeps its upper bound tight.
    """
    folded_bytes, term_sizes, doc_lengths = _tokenize_terms(shard["text"])
    if not len(term_sizes):
        return
    buffers = pa.py_buffer(
        lengths_to_offsets(term_sizes).astype(np.int32)
    ), pa.py_buffer(folded_bytes.tobytes().translate(None, b"\0"))
    terms = pc.dictionary_encode(pa.StringArray.from_buffers(len(term_sizes), *buffers))
    doc_order = np.argsort(-doc_lengths, kind="stable")
    posting_keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.argsort(doc_order), doc_lengths
    )
    posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
    term_ids = posting_keys >> 32
    doc_columns = posting_keys & 0xFFFFFFFF
    doc_freqs = np.bincount(term_ids)
    term_order = np.argsort(-doc_freqs, kind="stable")
    impacts = scoring.impacts(
        term_freqs,
        scoring.norms(doc_lengths[doc_order], n_documents, n_terms)[doc_columns],
    )
    treap = K2Treap.build(np.argsort(term_order)[term_ids], doc_columns, impacts)

    def to_single_row_list(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    yield pa.record_batch(
        {
            "n_documents": [treap.width],
            "doc_ids": to_single_row_list(
                shard["doc_id"].take(doc_order[: treap.width])
            ),
            "terms": to_single_row_list(terms.dictionary.take(term_order)),
            "frequencies": to_single_row_list(pa.array(doc_freqs[term_order])),
            "treap": [treap.to_bytes()],
        }
    )
