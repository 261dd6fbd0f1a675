"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the directory containing the corpus tables.
All stages except the last preserve the input columns, regardless of their names. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lawledger.llm.frames import frees_scratch, read_table
from lawledger.llm.language import drop_unidentified_languages, fit_language_model
from lawledger.llm.line_duplicates import drop_duplicate_lines
from lawledger.llm.near_duplicates import drop_near_duplicates
from lawledger.llm.packing import pack_documents
from lawledger.llm.quality import filter_by_quality, fit_quality_model
from lawledger.llm.queries import BYTE_BPE_FILE, quality_labels
from lawledger.llm.shingles import MinHashScheme
from lawledger.llm.tokens import TextTokenizer, resolve_tokenizer_path
from lawledger.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in `lang`, including null and empty texts.

    Duplicate rows count once in training and are kept or dropped together. If no row has a language label,
    all rows are kept.
    """
    return drop_unidentified_languages(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules learned from the `labels` table. Without labels, all rows are kept.

    Null text is treated as empty. Duplicate rows count once in training and are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, quality_labels(spark, sf_dir))
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, drop documents left with none, and update n_chars.

    Null and blank texts are kept. Duplicate rows count as one document and are not deduplicated against each other.
    """
    cleaned = drop_duplicate_lines(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents sharing 80% of their five-word shingles.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs, MinHashScheme(min_percent=80, shingle_words=5))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their segments packed into 1,024-token sequences.

    Null text is treated as empty.
    """
    segments = pack_documents(
        docs,
        TextTokenizer.load(resolve_tokenizer_path(BYTE_BPE_FILE)),
        capacity=1024,
        separator=0,
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in scratch storage.

    Only the final output is retained; the four intermediate copies of the corpus are cleaned up.
    """
    return _run_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@frees_scratch
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    spark = docs.sparkSession
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
