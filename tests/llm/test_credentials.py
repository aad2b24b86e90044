"""Test credential spans against a Python regex reference. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from cohortloom.llm import queries
from cohortloom.llm.credentials import (
    BASE_KINDS,
    COMPLEMENTARY_ROLES,
    PATTERNS,
    SECRET,
    find_credentials,
    redact_credentials,
)
from tests.llm.corpus import documents, odd_rows
from tests.support import assert_rows_equal, to_sorted_rows

ACCESS_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "Made/Up+For7Tests" * 2
HEX_TOKEN = "0123456789abcdef" * 2

# Maps each input text to its expected (kind, value) matches.
LINKED_CREDENTIAL_CASES = {
    "user=ana": [],
    "pwd=x1!": [],
    f"see https://db.example/ or 10.0.0.1 {OPAQUE_TOKEN}": [],
    "user=ana host=db.example": [],
    "😀 user=ana\npwd=x1!": [("account", "ana"), ("passphrase", "x1!")],
    "user=ana\n \npwd=x1!": [],
    "[one]\nuser=ana\n[two]\npwd=x1!\nhost=db.example": [
        ("passphrase", "x1!"),
        ("server", "db.example"),
    ],
    "intro\n\nuser=ana"
    + " " * 252
    + "pwd=x1!": [("account", "ana"), ("passphrase", "x1!")],
    "intro\n\nuser=ana" + " " * 253 + "pwd=x1!": [],
    f"{OPAQUE_TOKEN} belongs to {ACCESS_ID}": [
        ("opaque", OPAQUE_TOKEN),
        ("access", ACCESS_ID),
    ],
    "postgres://ana:x1!@db.example:5432/x": [
        ("url_user", "ana"),
        ("url_password", "x1!"),
        ("url_host", "db.example:5432"),
    ],
    f'at 10.0.0.1, TOKEN = "{HEX_TOKEN}"': [
        ("address", "10.0.0.1"),
        ("assign", HEX_TOKEN),
        ("hex", HEX_TOKEN),
    ],
    f"{HEX_TOKEN * 40} login: ana": [("hex", HEX_TOKEN * 40), ("account", "ana")],
}


def find_strong_spans(text: str | None) -> list[tuple]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(assign_regex, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 20
        ),
        *(
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text or "")
            if len(m[0]) >= 24
        ),
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_text_fragments() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "secret",
        ": ",
        "=",
        '"',
        "abcde",
        "f",
        HEX_TOKEN[:23],
        ACCESS_ID[:19],
        "\n\n",
        *"😀\n ",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(500)]
    return list(
        enumerate([*texts, "token: token: swallowed", f"é {HEX_TOKEN}\n" * 20_000], 100)
    )


@pytest.mark.parametrize("made_up", [True, False])
def test_strong_span_counts_and_offsets_match_reference(
    spark, data_root, tmp_path, made_up
):
    data_dir = tmp_path if made_up else data_root / "sf0.01"
    if made_up:
        documents(
            spark, odd_rows() + make_text_fragments() + make_text_fragments()[:50]
        ).write.parquet(str(data_dir / "documents.parquet"))

    def summarize_spans(text):
        spans = find_strong_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            *counts,
            sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest(),
        )

    rows = to_sorted_rows(
        pq.read_table(data_dir / "documents.parquet"), "doc_id", "text"
    )
    result_df = queries.credential_spans(spark, str(data_dir)).drop("spans")
    assert_rows_equal(
        result_df, [(doc_id, *summarize_spans(text)) for doc_id, text in rows]
    )


def test_weak_matches_require_nearby_complementary_match(spark, without_broadcasts):
    texts = list(LINKED_CREDENTIAL_CASES)
    results = find_credentials(documents(spark, enumerate(texts))).collect()
    values = {
        texts[n]: [(span.kind, texts[n][span.value_start : span.end]) for span in spans]
        for n, spans in results
    }
    assert values == LINKED_CREDENTIAL_CASES


@pytest.mark.parametrize(
    ("user", "password"),
    [("", "x!"), ("u" * 65, "p@s:s"), ("u" * 5000, "p!" * 2500)],
    ids=len,
)
def test_url_components_have_no_length_limits(spark, user, password):
    text = f"see redis://{user}:{password}@db.example:6379/0"
    (spans,) = find_credentials(documents(spark, [(1, text)])).select("spans").first()
    parts = [
        ("url_user", user),
        ("url_password", password),
        ("url_host", "db.example:6379"),
    ]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        part for part in parts if part[1]
    ]


def test_fully_redacts_quoted_and_punctuated_secrets(spark):
    secrets = {
        "password={} next": "madeUp1!Tail#99",
        "password: {}\n": "p@s;s,w0rd",
        'password = "{}" next': "made up horse battery",
        "secret='{}'": r"it\'s made up",
        'pin=1;token="{}"': "a b c d",
        "user={user} pwd='{}' next": "my made-up dog",
        "Pwd={} next": "x1!;rest;Server=db.example",
        "token={}": "x!" * 200_000,
    }
    docs = documents(
        spark,
        [
            (1, template.format(secret, user="ana"))
            for template, secret in secrets.items()
        ],
    )
    assert_rows_equal(
        redact_credentials(docs, "*").select("text"),
        [(template.format("*", user="*"),) for template in secrets],
    )


def brute_force_spans(text: str) -> str:
    """Return the expected spans as a string, comparing all pairs of matches within each scope."""
    boundaries = [
        0,
        *(
            gap.end()
            for gap in re.finditer(r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n)", text)
        ),
        len(text),
    ]
    spans = []
    for scope_start, scope_end in zip(boundaries, boundaries[1:]):
        candidates = []
        for rank, pattern in enumerate(PATTERNS):
            for match in re.finditer(
                f"{pattern.label}({pattern.value})",
                text[scope_start:scope_end],
                re.ASCII,
            ):
                is_first = all(
                    other.span(1) != match.span(1) for *_, other in candidates
                )
                if len(match[1]) >= pattern.min_length and (
                    is_first or pattern.kind in BASE_KINDS
                ):
                    candidates.append((rank, pattern, match))

        def is_linked(pattern, match) -> bool:
            return not pattern.is_weak or any(
                {pattern.role, other_pattern.role} in map(set, COMPLEMENTARY_ROLES)
                and 0
                <= max(other.start(1) - match.end(), match.start(1) - other.end())
                <= 256
                for _, other_pattern, other in candidates
            )

        secret_starts = {
            match.start(1)
            for _, pattern, match in candidates
            if pattern.role == SECRET and is_linked(pattern, match)
        }
        spans += [
            (
                scope_start + match.start(0 if pattern.is_named else 1),
                rank,
                pattern.kind,
                scope_start + match.end(),
            )
            for rank, pattern, match in candidates
            if is_linked(pattern, match)
            or pattern.role == SECRET
            and match.start(1) in secret_starts
        ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_all_spans_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "user=",
        "pwd=",
        "password: ",
        "host=",
        "db://",
        "ana",
        "x1!",
        "10.0.0.1",
        OPAQUE_TOKEN,
        ACCESS_ID,
        HEX_TOKEN,
    ]
    fragments += ["\n\n", "\n[part]\n", " " * 120, " é" * 125, *":@;\"'\n    "]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(1500)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(doc_id, brute_force_spans(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind in re.findall("[a-z_]+", spans)} == {
        pattern.kind for pattern in PATTERNS
    }
    assert_rows_equal(
        queries.credential_spans(spark, str(tmp_path)).select("doc_id", "spans"),
        expected,
    )


def test_matches_are_not_linked_across_rows_with_same_id(spark):
    rows = [(doc_id, text) for doc_id in (1, None) for text in ("user=ana", "pwd=x1!")]
    assert_rows_equal(
        find_credentials(documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )


def test_redacts_only_detected_values(spark):
    rows = (
        odd_rows()
        + make_text_fragments()
        + list(enumerate(LINKED_CREDENTIAL_CASES, 1000))
    )
    docs = documents(spark, rows)
    spans = dict(find_credentials(docs).collect())

    def redact_text(doc_id, text):
        masked_offsets = {
            offset
            for span in spans[doc_id]
            for offset in range(span.value_start, span.end)
        }
        parts = (
            (
                char
                if i not in masked_offsets
                else "" if i - 1 in masked_offsets else "[REDACTED]"
            )
            for i, char in enumerate(text)
        )
        return "".join(parts)

    redacted_df = redact_credentials(docs)
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, text and redact_text(doc_id, text)) for doc_id, text in rows],
    )
    assert to_sorted_rows(redacted_df.drop("text")) == to_sorted_rows(docs.drop("text"))


def test_empty_input(spark):
    assert find_credentials(documents(spark, [])).isEmpty()
