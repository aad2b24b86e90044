"""Subtractable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into three cells, each storing a count, the XOR of its digests and the XOR of their checksums
(Goodrich and Mitzenmacher, 2011). Subtracting one version's table from another's cancels their shared paragraphs. A
digest can be recovered from a pure cell, which holds only that digest; peeling it from its other cells can make them
pure in turn. If peeling stalls, the difference exceeds the table's capacity and is retried with a larger table.

Tables are stored as arrays of their non-empty cells, and all operations are row-level Spark SQL expressions. There is
no shuffle, and a text with n paragraphs costs O(n log n).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import let, array_indices
from cohortloom.operators.frames import with_column_evaluated_once

DEFAULT_CELLS = 96

_CELLS_PER_DIGEST = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
# Peeling is treated as stalled if it needs more passes than this.
_MAX_PASSES = 16
_CELL_FIELDS = {
    "cell": "bigint",
    "count": "bigint",
    "digest": "bigint",
    "checksum": "int",
}


def split_paragraphs(text: Column) -> Column:
    """Split a text into its non-blank lines."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r\f\v")) != "",
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of the paragraphs from `split_paragraphs`."""
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def _make_cell(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        cell_index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _make_digest_entries(digest: Column, count: Column, n_cells: Column) -> Column:
    """Build the entries that insert a digest ``count`` times. Each entry maps to a different third of the table."""
    cell_indices = (
        F.pmod(
            F.xxhash64(digest, F.lit(subtable)), F.floor(n_cells / _CELLS_PER_DIGEST)
        )
        * _CELLS_PER_DIGEST
        + subtable
        for subtable in range(_CELLS_PER_DIGEST)
    )
    return F.array(
        *(
            _make_cell(cell_index, count.cast("bigint"), digest, F.hash(digest))
            for cell_index in cell_indices
        )
    )


def _sum_entries_by_cell(entries: Column) -> Column:
    """Aggregate entries into a table of non-empty cells, sorted by cell index."""

    def add_entry(acc: Column, entry: Column) -> Column:
        digest = acc.digest.bitwiseXOR(entry.digest)
        checksum = acc.checksum.bitwiseXOR(entry.checksum)
        return _make_cell(acc.cell, acc["count"] + entry["count"], digest, checksum)

    def sum_runs(sorted_entries: Column) -> Column:
        def sum_run(run_starts: Column, start: Column, run_idx: Column) -> Column:
            length = (
                F.coalesce(F.get(run_starts, run_idx + 1), F.size(sorted_entries))
                - start
            )
            return F.aggregate(
                F.slice(sorted_entries, start + 2, length - 1),
                F.get(sorted_entries, start),
                add_entry,
            )

        return let(
            F.filter(
                array_indices(sorted_entries),
                lambda i: ~F.get(sorted_entries, i).cell.eqNullSafe(
                    F.get(sorted_entries, i - 1).cell
                ),
            ),
            lambda run_starts: F.transform(
                run_starts, lambda start, run_idx: sum_run(run_starts, start, run_idx)
            ),
        )

    cells = let(F.sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0) | (cell.digest != 0) | (cell.checksum != 0),
    )


def sketch(digests: Column, n_cells: Column) -> Column:
    """Build an IBLT with ``n_cells`` cells from an array of distinct digests."""
    return _sum_entries_by_cell(
        F.flatten(
            F.transform(
                digests, lambda digest: _make_digest_entries(digest, F.lit(1), n_cells)
            )
        )
    )


def subtract(table: Column, other: Column) -> Column:
    """Return the IBLT of the symmetric difference, with count 1 for digests only in ``table`` and -1 for ``other``."""
    negated = F.transform(
        other,
        lambda cell: _make_cell(cell.cell, -cell["count"], cell.digest, cell.checksum),
    )
    return _sum_entries_by_cell(F.concat(table, negated))


def peel(difference: Column, n_cells: Column) -> Column:
    """Decode a difference table into ``removed`` (count 1) and ``added`` (-1) digests, with undecoded cells in ``left``."""

    def make_state(remaining: Column, removed: Column, added: Column) -> Column:
        return F.struct(
            remaining.alias("left"),
            removed.alias("removed"),
            added.alias("added"),
            n_cells.alias("n_cells"),
        )

    def find_pure_digests(table: Column, count: int) -> Column:
        pure_cells = F.filter(
            table,
            lambda cell: (cell["count"] == count)
            & (cell.checksum == F.hash(cell.digest)),
        )
        return F.array_distinct(pure_cells.digest)

    def peel_digests(state: Column, decoded: Column) -> Column:
        def make_entries(digests: Column, count: int) -> Column:
            return F.flatten(
                F.transform(
                    digests,
                    lambda digest: _make_digest_entries(digest, F.lit(count), n_cells),
                )
            )

        remaining = _sum_entries_by_cell(
            F.concat(
                state.left,
                make_entries(decoded.removed, -1),
                make_entries(decoded.added, 1),
            )
        )
        return make_state(
            remaining,
            F.concat(state.removed, decoded.removed),
            F.concat(state.added, decoded.added),
        )

    def run_pass(state: Column, _: Column) -> Column:
        pure_digests = F.struct(
            find_pure_digests(state.left, 1).alias("removed"),
            find_pure_digests(state.left, -1).alias("added"),
        )
        peeled = let(
            pure_digests,
            lambda decoded: F.when(
                F.size(decoded.removed) + F.size(decoded.added) > 0,
                peel_digests(state, decoded),
            ),
        )
        return F.coalesce(F.when(F.size(state.left) > 0, peeled), state)

    empty_digests = F.array().cast("array<bigint>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PASSES)),
        make_state(difference, empty_digests, empty_digests),
        run_pass,
    )


def serialize_fingerprint(table: Column) -> Column:
    """Serialize a table as comma-separated ``cell:count:digest:checksum`` entries, one per non-empty cell."""
    return F.array_join(
        F.transform(
            table, lambda cell: F.concat_ws(":", *(cell[name] for name in _CELL_FIELDS))
        ),
        ",",
    )


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse a serialized fingerprint into a table, for use with `subtract` and `peel` without the original text."""

    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            *(
                fields[i].cast(sql_type)
                for i, sql_type in enumerate(_CELL_FIELDS.values())
            )
        )

    cells = F.filter(F.split(fingerprint, ","), lambda cell: cell != "")
    return F.transform(cells, lambda cell: let(F.split(cell, ":"), parse_cell))


def _table_size(n_cells: int) -> Column:
    if n_cells < _CELLS_PER_DIGEST:
        raise ValueError(f"n_cells must be at least {_CELLS_PER_DIGEST}")
    return F.lit(n_cells).cast("bigint")


def fingerprint_documents(
    documents: DataFrame, n_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Return each row's ``doc_id`` and text ``fingerprint``. Edge cases are handled as in `compare_versions`."""
    table = sketch(paragraph_digests(F.col("text")), _table_size(n_cells))
    return documents.select("doc_id", serialize_fingerprint(table).alias("fingerprint"))


def _retry_with_larger_tables(
    attempt: Column, digests: Column, other_digests: Column
) -> Column:
    """Return ``attempt`` if it decoded fully; otherwise retry with larger tables, up to `_MAX_ATTEMPTS` attempts in total."""

    def retry(previous: Column, _: Column) -> Column:
        size = previous.n_cells * _GROWTH_FACTOR
        next_attempt = peel(
            subtract(sketch(digests, size), sketch(other_digests, size)), size
        )
        return F.when(F.size(previous.left) > 0, next_attempt).otherwise(previous)

    return F.aggregate(F.sequence(F.lit(2), F.lit(_MAX_ATTEMPTS)), attempt, retry)


def _build_diff_report(attempt: Column, base: Column, other: Column) -> Column:
    intersection_size = F.size(base.digests) - F.size(attempt.removed)
    union_size = F.size(base.digests) + F.size(attempt.added)
    return F.struct(
        other.text.alias("text"),
        serialize_fingerprint(other.table).alias("fingerprint"),
        F.when(
            F.size(attempt.left) == 0,
            F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
        ).alias("likeness"),
        F.sort_array(attempt.removed).alias("removed"),
        F.sort_array(attempt.added).alias("added"),
        attempt.n_cells.alias("n_cells"),
    )


def compare_versions(
    documents: DataFrame, *version_cols: str, n_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Fingerprint each row's ``text`` and diff the texts in ``version_cols`` against it.

    Returns ``doc_id``, ``text``, ``fingerprint`` and a struct named after each version column. The struct holds that
    version's ``text`` and ``fingerprint``, the ``removed`` and ``added`` paragraph digests, the ``n_cells`` at which
    decoding succeeded, and ``likeness``: the Jaccard similarity of the paragraph sets (null if every table size failed).

    Paragraph order, duplicate paragraphs and blank lines are ignored. Null and empty texts have an empty fingerprint
    and compare as identical. Very long texts are read in full, with the same limit on fingerprint size as any other.
    Rows with null ids and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    size = _table_size(n_cells)

    def sketch_text(text: Column) -> Column:
        def build_struct(digests: Column) -> Column:
            return F.struct(
                text.alias("text"),
                digests.alias("digests"),
                sketch(digests, size).alias("table"),
            )

        return let(paragraph_digests(text), build_struct)

    base = F.col("texts")[0]
    others = F.slice("texts", 2, len(version_cols))
    steps = {
        "texts": F.transform(F.array("text", *version_cols), sketch_text),
        "differences": F.transform(
            others, lambda other: subtract(base.table, other.table)
        ),
        "attempts": F.transform(
            "differences", lambda difference: peel(difference, size)
        ),
        "outcomes": F.zip_with(
            "attempts",
            others,
            lambda attempt, other: _retry_with_larger_tables(
                attempt, base.digests, other.digests
            ),
        ),
        "reports": F.zip_with(
            "outcomes",
            others,
            lambda outcome, other: _build_diff_report(outcome, base, other),
        ),
    }
    df = documents.select("doc_id", "text", *version_cols)
    for name, expression in steps.items():
        df = with_column_evaluated_once(df, name, expression)
    report_cols = (
        F.col("reports")[i].alias(name) for i, name in enumerate(version_cols)
    )
    return df.select(
        "doc_id",
        base.text.alias("text"),
        serialize_fingerprint(base.table).alias("fingerprint"),
        *report_cols,
    )
