"""Test that each corpus pipeline stage affects its target documents and leaves the rest unchanged."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortloom.llm.queries import WORD_TOKENIZER
from cohortloom.llm.tokenizing import resolve_tokenizer_path
from cohortloom.runtime.scratch import materialize
from tests.llm.corpus import documents, odd_rows, prose
from tests.support import to_sorted_rows

CLEAN_ROWS = [
    (doc_id, prose(doc_id, 200, lang), lang, "good")
    for doc_id, lang in enumerate(["en", "de", "fr"] * 8)
]
# The password is synthetic test data.
ROW_WITH_CREDENTIAL = (50, prose("leaky") + " password = madeUp1234", "en", "good")
DROPPED_ROWS_BY_STAGE = {
    "quality_rules": [
        (60, "too short", "en", "good"),
        (61, None, None, None),
        (62, "la " * 99, "fr", "good"),
    ],
    "language_id": [
        (70, " ".join(chr(0x4E00 + i) * 2 for i in range(99)), None, "good")
    ],
    "near_dedup": [
        (80, *CLEAN_ROWS[0][1:]),
        (81, CLEAN_ROWS[1][1] + " and more", "de", "other"),
        CLEAN_ROWS[2],
    ],
    "secret_scan": [],
}


def test_each_stage_drops_expected_rows(spark):
    docs = documents(
        spark,
        [
            *CLEAN_ROWS,
            ROW_WITH_CREDENTIAL,
            *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
        ],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        assert sorted(to_sorted_rows(dropped_df)) == sorted(
            row[:1] for row in DROPPED_ROWS_BY_STAGE[name]
        )
    redacted_row = (
        ROW_WITH_CREDENTIAL[0],
        ROW_WITH_CREDENTIAL[1].replace("madeUp1234", "[REDACTED]"),
        *ROW_WITH_CREDENTIAL[2:],
    )
    assert to_sorted_rows(docs) == to_sorted_rows(
        documents(spark, [*CLEAN_ROWS, redacted_row])
    )


def test_pipeline_packs_token_ids_of_retained_documents(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        ROW_WITH_CREDENTIAL,
        *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
    ]
    documents(spark, rows, clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected_texts = {
        row[0]: row[1].replace("madeUp1234", "[REDACTED]")
        for row in (*CLEAN_ROWS, ROW_WITH_CREDENTIAL)
    }
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    edge_case_df = documents(
        spark, [(doc_id, text, "en" if doc_id else None) for doc_id, text in odd_rows()]
    )
    output_ids = {
        doc_id
        for (doc_id,) in to_sorted_rows(stage(spark, edge_case_df, "").select("doc_id"))
    }
    assert (
        {None, -(2**63), 13, 20} <= output_ids <= {doc_id for doc_id, _ in odd_rows()}
    )
    assert (0 in output_ids) == (name not in ("quality_rules", "language_id"))
    assert stage(spark, documents(spark, []), "").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_map_and_variant_columns_through_skewed_joins(
    spark, without_broadcasts, name, stage
):
    base_df = documents(
        spark,
        [
            *CLEAN_ROWS,
            *[ROW_WITH_CREDENTIAL] * 12,
            (None, *ROW_WITH_CREDENTIAL[1:]),
            (None, *ROW_WITH_CREDENTIAL[1:]),
            *DROPPED_ROWS_BY_STAGE["near_dedup"],
        ],
    )
    extra_columns = {
        "tags": F.create_map(F.lit("id"), "doc_id"),
        "raw.json": F.parse_json(F.lit("[1]")),
    }
    result_df = materialize(
        stage(spark, base_df.withColumns(extra_columns).repartition(3), "")
    )
    assert to_sorted_rows(result_df.drop(*extra_columns)) == to_sorted_rows(
        stage(spark, base_df, "")
    )
    assert (
        name == "packing"
        or result_df.filter(
            "NOT tags.id <=> doc_id OR string(`raw.json`) != '[1]'"
        ).isEmpty()
    )
