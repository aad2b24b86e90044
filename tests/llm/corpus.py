"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.frames import create_small_df
from cohortloom.specifications import build_specification_query

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket component_id digest document draw fingerprint guess host ids kept key lang_pred length n_shingles "
    "n_tokens n_words node part perspective registers score set shard signals spans start texts _salt"
).split()

_SYLLABLES = {
    "en": "th er ing ou an st ed ly tion wh".split(),
    "de": "sch ein ung ü ver ge keit ß ach tz".split(),
    "fr": "eau é que oi ment è aux ç elle ier".split(),
    "ru": "ов ст на ени пр ть ко ый ра ски".split(),
}


def prose(seed, n_words: int = 120, lang: str = "en") -> str:
    """Generate seeded random text in a synthetic language, with 12 words per line."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "word",
    "two words",
    "  Leading,  doubled and trailing spaces \n",
    "12 345 ... !!",
    "no\u00a0break \u2003 em\u3000 \u0085 \x1c \x00 ▁ marks ▁▁ here",
    "Naïve e\u0301 \u0301 ΟΔΟΣ İ 語 😀😀 \uffff \ufffd it's 'll",
    "<|endoftext|> and <s> </s> <unk> <0x0A>\r\n\r\n",
    " " * 77 + "x" * 3000,
    "la " * 400,
    prose("very long", 150_000),
)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return `EDGE_CASE_TEXTS` and prose rows, with boundary ids, a null id, a duplicate row and a duplicate text."""
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(12))]
    id_edge_cases = [
        (-(2**63), prose("least")),
        (2**63 - 1, prose(0)),
        (None, prose("nameless")),
    ]
    return [*enumerate(texts), *id_edge_cases, (len(texts) - 1, texts[-1])]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows, optionally adding `CONFLICTING_COLUMN_NAMES`."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = create_small_df(spark, padded_rows, DOCUMENT_SCHEMA)
    return (
        df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )


def run_reference_sql(data_dir: Path, query_name: str) -> list[tuple]:
    """Run the named reference query in DuckDB on the documents in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(build_specification_query(query_name)).fetchall()
