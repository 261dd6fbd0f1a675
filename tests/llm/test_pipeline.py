from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from lawledger.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored
from tests.llm.test_near_duplicates import (
    brute_force_near_duplicates as near_duplicates_by_brute_force,
)
from tests.llm.test_packing import sum_contiguous_lengths


def test_each_stage_consumes_previous_stage_output(
    spark, archive, monkeypatch, library_tokenizer
):
    stage_outputs, scratch_files = [], []

    def materialize_and_record(df):
        materialized_df = materialize(df)
        assert (
            materialized_df.dtypes
            == spark.read.parquet(f"{archive}/documents.parquet").dtypes
        )
        stage_outputs.append({row.doc_id: row for row in materialized_df.collect()})
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in materialized_df.inputFiles()
        )
        assert scratch_files[-1].exists()
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    pieces = corpus_pipeline.run(spark, archive).collect()
    assert not any(file.exists() for file in scratch_files)
    known_language, high_quality, line_deduped, doc_deduped = stage_outputs
    assert (
        known_language.keys()
        > high_quality.keys()
        > line_deduped.keys()
        >= doc_deduped.keys()
    )

    labels = stored(archive, "labels", "doc_id", "quality")
    clean_ids, junk_ids = (
        {doc_id for doc_id, label in labels if label == target} for target in (1, 0)
    )
    assert len(clean_ids & high_quality.keys()) >= 0.98 * len(clean_ids) and len(
        junk_ids & high_quality.keys()
    ) <= 0.05 * len(junk_ids)

    lines = [
        line.strip()
        for row in line_deduped.values()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) for row in line_deduped.values()
    )

    groups = near_duplicates_by_brute_force(
        [(row.doc_id, row.text) for row in line_deduped.values()], 80
    )
    assert doc_deduped == {
        doc_id: line_deduped[doc_id] for doc_id, *_, is_kept in groups if is_kept
    }

    lengths = {
        i: len(library_tokenizer.encode(row.text, add_special_tokens=False)) + 1
        for i, row in doc_deduped.items()
    }
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == lengths


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, texts):
    df = documents(spark, [*enumerate(texts)] * 2).selectExpr(
        "*",
        "if(doc_id > 3, 'en', null) as lang",
        "string(null) as source",
        "bigint(null) as n_chars",
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    df.selectExpr("doc_id", "int(null) as quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert bool(packed_doc_ids) == bool(texts)
    assert all(
        doc_id < len(EDGE_CASE_TEXTS) and any(map(str.isalpha, texts[doc_id]))
        for doc_id in packed_doc_ids
    )
