"""Queries that run each corpus operator on a full table, given a SparkSession and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
)

from lawledger.functions.expressions import typed_literal
from lawledger.llm.chat import render_dialogues, build_participant_dialogues
from lawledger.llm.frames import read_table
from lawledger.llm.language import fit_language_model, identify_languages
from lawledger.llm.lexical_search import Bm25, rank_documents
from lawledger.llm.license_rules import BASE_SIGNATURES, SIGNATURES
from lawledger.llm.licenses import scan_licenses
from lawledger.llm.line_duplicates import deduplicate_lines
from lawledger.llm.near_duplicates import near_duplicate_groups
from lawledger.llm.neighbours import nearest_neighbours
from lawledger.llm.packing import pack_documents
from lawledger.llm.piece_model import PieceModel
from lawledger.llm.pieces import encode_documents
from lawledger.llm.pivot_search import exact_top_k, quantize
from lawledger.llm.quality import fit_quality_model, score_quality
from lawledger.llm.shingles import MinHashScheme
from lawledger.llm.simhash import simhash_groups
from lawledger.llm.tokens import TextTokenizer, resolve_tokenizer_path
from lawledger.llm.whitening import fit_whitening, whiten

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def sentence_pieces(
    spark: SparkSession, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check result."""
    model = PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = encode_documents(read_table(spark, path, "documents"), model, verify=True)
    return encoded.select(
        "doc_id",
        "ids",
        array_size("ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, path, "documents"), MinHashScheme(min_percent=85)
    )


def exact_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return the exact top 10 other vectors by quantized inner product for every 100th vec_id."""
    vectors = quantize(read_table(spark, path, "embeddings"), scale=1024)
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training to measure accuracy."""
    documents = read_table(spark, path, "documents")
    held_out = _fold_index(5) == 0
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def approximate_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return the approximate top 20 other vectors by inner product for every 20th vec_id, using hash-based search."""
    embeddings = read_table(spark, path, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def chat_examples(
    spark: SparkSession, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation from each participant's perspective, as text and token ids with loss masks."""
    dialogues = build_participant_dialogues(read_table(spark, path, "conversations"))
    return render_dialogues(
        dialogues,
        TextTokenizer.load(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)),
    )


def packed_sequences(
    spark: SparkSession, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and a checksum of its ids."""
    tokenizer = TextTokenizer.load(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    chunks = pack_documents(
        read_table(spark, path, "documents"), tokenizer, capacity=1024, separator=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Detect the licenses in each document. Base signature matches are counted and reported even if suppressed."""
    base_priorities = [SIGNATURES.index(signature) for signature in BASE_SIGNATURES]
    base_detections = F.filter(
        "detections", lambda detection: detection["priority"].isin(base_priorities)
    )
    return scan_licenses(read_table(spark, path, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).cast("bigint").alias("first_word"),
        array_max(base_detections["first_word"]).cast("bigint").alias("last_word"),
        _listed(base_detections["label"]).alias("base_labels"),
        _listed(concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Remove and count each document's lines that match an earlier line exactly or within edit distance 2."""
    return deduplicate_lines(read_table(spark, path, "documents"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third from training to measure accuracy."""
    documents = read_table(spark, path, "documents")
    held_out = _fold_index(3) == 1
    scores = score_quality(
        documents,
        fit_quality_model(documents, quality_labels(spark, path).where(~held_out)),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def ranked_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    documents = read_table(spark, path, "documents")
    benchmark_items = read_table(spark, path, "benchmark")
    return rank_documents(
        documents, benchmark_items, k=10, scoring=Bm25(k1_tenths=8, b_percent=90)
    )


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Return the first 16 whitened components of each vector, after quantizing it and adding a large offset.

    deviation is the vector's exact squared distance from the mean times n squared, or null on 64-bit overflow.
    """
    quantized = quantize(read_table(spark, path, "embeddings"), scale=64)
    vectors = quantized.withColumn(
        "embedding", transform("embedding", lambda x: x + 1_000_000)
    )
    model = fit_whitening(vectors, n_components=16)
    dimension_stats = [
        {"n": n, "total": int(total)}
        for n, total in zip(model.centre.counts, model.centre.sums)
    ]
    centre = typed_literal(dimension_stats, "array<struct<n: bigint, total: bigint>>")
    scaled_diffs = transform(
        "embedding",
        lambda x, i: try_subtract(try_multiply(centre[i].n, x), centre[i].total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened_df = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        typed_literal(model.explained, "array<double>")[col("pos")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def simhash_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group, linking pairs within Hamming distance 2."""
    groups = simhash_groups(
        read_table(spark, path, "documents"), max_distance=2, shingle_words=3, seed=42
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the quality labels in the schema expected by `fit_quality_model`."""
    return read_table(spark, path, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _listed(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
