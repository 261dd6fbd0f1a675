import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence

from lawledger.llm import language
from lawledger.llm.language import (
    LanguageModel,
    drop_unidentified_languages,
    fit_language_model,
    identify_languages,
)
from lawledger.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored, words
from tests.support import assert_rows_equal

# Three synthetic languages. The first two share an alphabet.
VOCABULARIES = {
    "aa": words(random.Random(1), 300),
    "bb": words(random.Random(2), 300),
    "cc": words(random.Random(3), 300, letters="αβγδεηικλμνοπρτ"),
}


def generate_text(lang: str, seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=n_words))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (i, generate_text(lang, i), lang)
        for i, lang in enumerate(["aa", "bb", "bb"] * 40)
    ]
    rows += [
        (200, None, "zz"),
        (201, generate_text("cc", 0), None),
        (None, "", "aa"),
        rows[0],
    ]
    training_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return fit_language_model(training_df, texts_per_language=30)


def test_predicts_language_of_held_out_documents(spark, archive):
    true_labels = dict(stored(archive, "documents", "doc_id", "lang"))
    rows = document_languages(spark, archive).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_rejects_only_predictions_below_min_margin(spark, model):
    mixed_text = " ".join(
        word
        for pair in zip(VOCABULARIES["aa"], VOCABULARIES["bb"], strict=True)
        for word in pair
    )
    texts = [
        generate_text("aa", 900).upper().replace(" ", " ## "),
        generate_text("aa", 901, 2000) + " " + generate_text("bb", 902, 9000),
    ]
    documents_df = documents(
        spark, enumerate([*texts, generate_text("cc", 903), mixed_text])
    )
    predictions = sorted(
        identify_languages(documents_df, model, min_margin=0.05).collect()
    )
    assert list(model.dictionaries) == ["bb", "aa"]
    assert [row.lang_pred for row in predictions[:2]] == ["aa", "bb"]
    assert [row.rejected for row in predictions] == [False, False, True, True]
    assert (
        sorted(
            drop_unidentified_languages(documents_df, model, min_margin=0.05).collect()
        )
        == sorted(documents_df.collect())[:2]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "1́ ́", "é"] * 2
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.dictionaries and 0 <= row.score <= 1
        else:
            assert row[1:] == ("und", 0.0, True)


def test_handles_empty_and_single_language_models(spark, model):
    empty_model = fit_language_model(documents(spark, []).withColumn("lang", lit("aa")))
    documents_df = documents(
        spark, [(1, generate_text("aa", 950)), (2, generate_text("cc", 951))]
    )
    assert identify_languages(documents(spark, []), model).collect() == []
    assert {
        row[1:] for row in identify_languages(documents_df, empty_model).collect()
    } == {("und", 0.0, True)}
    predictions = sorted(
        identify_languages(
            documents_df, LanguageModel({"aa": model.dictionaries["aa"]})
        ).collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("aa", False),
        ("aa", True),
    ]
    with pytest.warns(UserWarning, match="no languages"):
        assert (
            drop_unidentified_languages(
                documents_df,
                fit_language_model(documents_df.withColumn("lang", lit(None))),
            ).count()
            == 2
        )


def test_identifies_scripts_without_spaces_and_deduplicates_training_rows(spark):
    # Two synthetic languages, one in Thai script and one in Chinese characters.
    scripts = {
        "th": "".join(map(chr, range(0x0E01, 0x0E2F))),
        "zh": "".join(map(chr, range(0x4E00, 0x4F00))),
    }
    vocabularies = {
        lang: words(random.Random(lang), 200, letters)
        for lang, letters in scripts.items()
    }
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(vocabularies[lang], k=25)), lang)
        for i, lang in enumerate([*scripts] * 60)
    ]
    training_df = spark.createDataFrame(
        rows[:80], "doc_id bigint, text string, lang string"
    )
    model = fit_language_model(training_df, texts_per_language=30)
    predictions_df = identify_languages(
        documents(spark, [row[:2] for row in rows[80:]]), model
    ).drop("score")
    assert sorted(predictions_df.collect()) == [
        (doc_id, lang, False) for doc_id, _, lang in rows[80:]
    ]

    duplicates_df = training_df.where("doc_id = 1").withColumn(
        "copy", explode(sequence(lit(1), lit(20_000)))
    )
    model_with_duplicates = fit_language_model(
        training_df.union(duplicates_df.drop("copy")), texts_per_language=30
    )
    assert list(model_with_duplicates.dictionaries.items()) == list(
        model.dictionaries.items()
    )


def test_training_and_prediction_match_reference_implementation(spark, archive):
    rows = stored(archive, "documents", "doc_id", "text", "lang")
    words_by_doc = {
        doc_id: re.findall(r"[^\W\d_]+", text.lower()) for doc_id, text, _ in rows
    }
    documents_df = spark.read.parquet(f"{archive}/documents.parquet")
    model = fit_language_model(
        documents_df, texts_per_language=len(rows), dictionary_bytes=4000
    )
    assert list(model.dictionaries) == [
        lang for lang, _ in Counter(lang for *_, lang in rows).most_common()
    ]
    for lang, dictionary in model.dictionaries.items():
        doc_frequencies = Counter(
            word
            for doc_id, _, doc_lang in rows
            if doc_lang == lang
            for word in set(words_by_doc[doc_id])
        )
        counts = [
            doc_frequencies[word] for word in reversed(dictionary.decode().split())
        ]
        assert (
            3950 < len(dictionary) <= 4000
            and counts == sorted(doc_frequencies.values(), reverse=True)[: len(counts)]
        )

    compressors = [
        language._DictionaryCompressor(dictionary)
        for dictionary in model.dictionaries.values()
    ]
    expected = []
    for doc_id, doc_words in words_by_doc.items():
        sizes = [
            compressor.size(f" {' '.join(doc_words)} ".encode())
            for compressor in compressors
        ]
        margin = 1 - min(sizes) / sorted(sizes)[1]
        best_lang = list(model.dictionaries)[sizes.index(min(sizes))]
        expected.append(
            (doc_id, best_lang, margin, margin < 0.02)
            if doc_words
            else (doc_id, "und", 0.0, True)
        )
    assert_rows_equal(identify_languages(documents_df, model), expected)
