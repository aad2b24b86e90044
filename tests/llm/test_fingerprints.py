"""Test diffs decoded from fingerprints against exact paragraph set differences."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortloom.llm import fingerprints
from cohortloom.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_versions,
    fingerprint_documents,
)
from cohortloom.operators.frames import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, odd_rows, prose
from tests.support import assert_rows_equal, get_physical_plan, to_sorted_rows


def split_paragraphs(text: str | None) -> set[str]:
    return {line for line in (text or "").split("\n") if line.strip(" \t\r\f\v")}


def revise_text(text: str | None, rng: random.Random) -> str:
    lines = [line for line in (text or "").split("\n") if rng.random() < 0.8]
    return "\n".join(
        [
            *lines,
            "",
            *lines[:1],
            *(f"new {rng.random()}" for _ in range(rng.choice([0, 3, 150]))),
        ]
    )


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, text, revise_text(text, rng), text, None)
        for doc_id, text in odd_rows()
    ]
    docs = create_small_df(
        spark,
        rows,
        "doc_id bigint, text string, draft string, copy string, lost string",
    )
    docs = docs.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )
    result_df = compare_versions(docs, "draft", "copy", "lost")
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    return result_df.collect()


def test_peeling_recovers_exact_paragraph_diff(spark, compared):
    lines = set().union(
        *(
            split_paragraphs(row.text) | split_paragraphs(row.draft.text)
            for row in compared
        )
    )
    hash_by_line = dict(
        to_sorted_rows(
            create_small_df(spark, zip(lines), "line string").select(
                "line", F.xxhash64("line")
            )
        )
    )
    assert len(compared) == len(odd_rows())
    for row in compared:
        for version in (row.draft, row.copy, row.lost):
            old, new = split_paragraphs(row.text), split_paragraphs(version.text)
            assert version.removed == sorted(hash_by_line[line] for line in old - new)
            assert version.added == sorted(hash_by_line[line] for line in new - old)
            assert version.likeness == (
                len(old & new) / len(old | new) if old | new else 1
            )
            assert (version.fingerprint == row.fingerprint) == (old == new)


def test_cell_count_scales_with_diff_size_not_text_length(compared):
    assert all(
        row.fingerprint.count(",") < DEFAULT_CELLS and row.copy.n_cells == DEFAULT_CELLS
        for row in compared
    )
    sizes = [
        (len(row.draft.removed + row.draft.added), row.draft.n_cells)
        for row in compared
    ]
    assert all(
        n_changes < n_cells <= max(8 * n_changes, 4 * DEFAULT_CELLS)
        for n_changes, n_cells in sizes
    )
    assert len({n_cells for _, n_cells in sizes}) >= 3


def test_compares_stored_fingerprints_without_source_text(spark):
    text = prose("stored", 6000)
    versions_df = documents(
        spark, [(1, text + "\nold"), (2, "new\n" + text), (3, None)]
    )
    fingerprint_by_id = dict(to_sorted_rows(fingerprint_documents(versions_df)))
    old, new = (
        fingerprints.parse_fingerprint(F.lit(fingerprint_by_id[doc_id]))
        for doc_id in (1, 2)
    )
    diff_col = fingerprints.peel(fingerprints.subtract(old, new), F.lit(DEFAULT_CELLS))
    diff, *hashes = (
        spark.range(1)
        .select(diff_col, F.xxhash64(F.lit("old")), F.xxhash64(F.lit("new")))
        .first()
    )
    assert (diff.left, diff.removed + diff.added, fingerprint_by_id[3]) == (
        [],
        hashes,
        "",
    )


def test_empty_input(spark):
    assert_rows_equal(compare_versions(documents(spark, []), "source"), [])
