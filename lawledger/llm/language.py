"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each language has a zstandard raw-content dictionary built from its words with the highest document frequency. Texts
are first normalized to lowercase letters, so that case, digits and markup do not mask differences between languages.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from lawledger.functions.expressions import typed_literal
from lawledger.llm.frames import repartition_if_small
from lawledger.operators.arrow_batches import limit_arrow_batch_size
from lawledger.operators.frames import compute_once

UNDETERMINED = "und"
# Chunks of this size are compressed independently. With larger chunks, a text would act as its own dictionary.
CHUNK_BYTES = 4096
COMPRESSION_LEVEL = 6
# zstandard stores input uncompressed unless it can save several bytes, which would hide differences between short
# texts. Prepending a run of zeros guarantees that saving. Runs of different lengths end at different bit offsets, so
# averaging over several gives sub-byte precision. Only as many runs are used as it takes to measure _MEASURED_BYTES.
_ZERO_RUNS = tuple(bytes(length) for length in (32, 38, 46, 56, 72, 104, 136, 264))
_MEASURED_BYTES = 1024
# Maximum dictionary token length. Longer runs of letters, as in scripts without spaces, are split.
PIECE_LETTERS = 32


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]

    def identify(self, text: Column, min_margin: float = 0.02) -> Column:
        """Classify a whole text and return a struct of lang_pred, score and rejected.

        lang_pred is the language that compresses best, with ties broken by language frequency. score, from 0 to 1,
        is the fraction of bytes saved relative to the runner-up, or to no dictionary if there is only one language.
        A text is rejected if its score is below `min_margin`, as with an unknown language or an even mix. If the text
        is null or has no letters, or the model has no languages, the result is `und` with score 0 and is rejected.
        """
        languages = np.array([*self.dictionaries, UNDETERMINED])
        dictionaries = list(self.dictionaries.values())

        @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _DictionaryCompressor(content)
                for content in dictionaries + [b""] * (2 - len(dictionaries))
            ]
            for texts in batches:
                sizes = np.zeros((len(texts), len(compressors)))
                for i, value in enumerate(texts):
                    if dictionaries and (data := value.as_py()) and not data.isspace():
                        sizes[i] = [compressor.size(data) for compressor in compressors]
                best, second_best = np.sort(sizes, axis=1)[:, :2].T
                is_scored = best > 0
                scores = 1 - np.divide(
                    best, second_best, out=np.ones(len(texts)), where=is_scored
                )
                columns = [
                    pa.array(
                        languages[
                            np.where(
                                is_scored,
                                sizes[:, : len(dictionaries) or 1].argmin(axis=1),
                                -1,
                            )
                        ]
                    ),
                    pa.array(scores),
                    pa.array(~is_scored | (scores < min_margin)),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["lang_pred", "score", "rejected"]
                )

        return classify(_normalize_text(text).cast("binary"))


def fit_language_model(
    examples: DataFrame,
    texts_per_language: int = 1000,
    dictionary_bytes: int = 2**16,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows, ignoring those with a null text or language.

    Up to `texts_per_language` whole texts are sampled per language by a hash of doc_id and text, so duplicate rows
    count once. Words are ranked by document frequency. Each dictionary holds at most `dictionary_bytes`, and empty
    input gives a model with no languages. Raises ValueError if there are more than `max_languages` languages, which
    suggests that the wrong column was used.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
    labelled = examples.select(
        col("lang").cast("string"), "text", sample_key.alias("draw")
    ).dropna(subset=["lang", "text"])
    counts_df = labelled.select("lang", "draw").distinct().groupBy("lang").count()
    counts = counts_df.orderBy(desc("count"), "lang").limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    # `draw` is uniform in [0, 1). Prefilter to plausible candidates so the shuffle stays small for common languages.
    sample_fractions = typed_literal(
        {row.lang: (2 * texts_per_language + 30) / row["count"] for row in counts},
        "map<string,double>",
    )
    candidates = labelled.where(col("draw") < try_element_at(sample_fractions, "lang"))
    sampled = _limit_per_language(
        candidates.select("lang", "draw").distinct(), texts_per_language, col("draw")
    )
    tokens = regexp_extract_all(
        _normalize_text(col("text")), lit(f"[^ ]{{1,{PIECE_LETTERS}}}"), 0
    )
    cutoffs = sampled.groupBy("lang").agg(F.max("draw").alias("last_draw"))
    doc_frequencies = (
        candidates.join(broadcast(cutoffs), "lang")
        .where("draw <= last_draw")
        .distinct()
        .select("lang", explode(array_distinct(tokens)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank_window = Window.partitionBy("lang").orderBy("place")
    vocabulary = (
        _limit_per_language(
            doc_frequencies, dictionary_bytes // 2, desc("count"), xxhash64("word")
        )
        .withColumn("filled", F.sum(octet_length("word") + 1).over(rank_window))
        .where(col("filled") < dictionary_bytes)
    )
    # Put the most frequent words last, where match offsets are cheapest to encode.
    sorted_words = sort_array(collect_list(struct("place", "word")), asc=False)["word"]
    contents = dict(
        vocabulary.groupBy("lang").agg(array_join(sorted_words, " ")).collect()
    )
    return LanguageModel(
        {row.lang: f" {contents.get(row.lang, '')} ".encode() for row in counts}
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return doc_id and the `LanguageModel.identify` fields per row, keeping duplicates and dropping other columns."""
    texts = limit_arrow_batch_size(
        repartition_if_small(documents.select("doc_id", "text"))
    )
    predictions = texts.select(
        "doc_id", model.identify(col("text"), min_margin).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_unidentified_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Filter out the rows that the model rejects, leaving all columns unchanged.

    A model with no languages cannot classify any text, so all rows are returned with a warning.
    """
    if not model.dictionaries:
        warnings.warn(
            "The model has no languages, so no document is dropped", stacklevel=2
        )
        return documents
    rows = limit_arrow_batch_size(repartition_if_small(documents)).select(
        struct("*").alias("row")
    )
    classified = compute_once(
        rows, rejected=model.identify(col("row.text"), min_margin)["rejected"]
    )
    return classified.where("not rejected").select("row.*")


class _DictionaryCompressor:
    """Measures compressed text size using the given dictionary, or no dictionary if `content` is empty."""

    def __init__(self, content: bytes):
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=CHUNK_BYTES,
            dict_size=2**16,
            write_content_size=0,
            write_dict_id=0,
        )
        dictionary = None
        if content:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        self._overheads = {prefix: len(self._compress(prefix)) for prefix in _ZERO_RUNS}

    def size(self, data: bytes) -> float:
        """Return the compressed size in bytes, excluding frame and prefix overhead, with a minimum of 1."""
        chunks = [
            data[start : start + CHUNK_BYTES]
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        prefixes = _ZERO_RUNS[: math.ceil(_MEASURED_BYTES / len(data))]
        sizes = (
            len(self._compress(prefix + chunk)) - self._overheads[prefix]
            for prefix in prefixes
            for chunk in chunks
        )
        return max(1, sum(sizes) / len(prefixes))


def _normalize_text(text: Column) -> Column:
    """Normalize text to lowercase words with one space on either side, or a single space if it has no letters."""
    padded = concat(lit(" "), lower(make_valid_utf8(text.cast("string"))), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M} ]\P{L}*| \P{L}+", " ")


def _limit_per_language(rows: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Keep the top `limit` rows per language, with the rank in `place`. Spark also applies the limit pre-shuffle."""
    rank = row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return rows.withColumn("place", rank).where(col("place") <= limit)
