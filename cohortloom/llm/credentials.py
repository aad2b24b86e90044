"""Detection and redaction of multi-part credentials in pure Spark SQL.

Strong patterns are reliable on their own. Weak patterns, such as a user name, a short password or an address, are too
common to report unless a complementary match occurs nearby in the same scope: a block of text delimited by blank lines
or ``[section]`` headers. Detection shuffles only match offsets, never texts or secrets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import let, prefix_scan
from cohortloom.llm.documents import wrap_rows_in_struct
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
OPAQUE = "opaque"


class CredentialPattern(NamedTuple):
    """A ``label`` regex followed by a ``value`` regex that must match at least ``min_length`` characters.

    Neither regex may span lines or contain capturing groups. The reported span starts at the label if ``is_named`` is
    true, and at the value otherwise.
    """

    kind: str
    role: str
    is_weak: bool
    label: str
    value: str
    min_length: int = 1
    is_named: bool = True


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_WEAK_SECRET_NAME = (
    "(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|token|auth|(?:access|account|api)?key)"
)
_WEAK_LABEL = f"(?<![A-Za-z]){_WEAK_SECRET_NAME}{_ASSIGNMENT}"
_TOKEN = "[A-Za-z0-9+/_-]"
# Match a whole value up to its closing quote, or else up to whitespace. Also stop at another secret label whose own value
# follows whitespace or is quoted, since this match would otherwise consume that label.
_WHOLE_VALUE = "|".join(
    [
        *(rf"(?<={quote})(?:[^{quote}\\\n]++|\\[^\n])++(?={quote})" for quote in "\"'"),
        rf"""(?:(?!{_WEAK_SECRET_NAME}["']?(?:\x20++[:=]|[:=][\x20"']))\S)++""",
    ]
)

# Patterns for credentials and their parts. This order breaks ties between spans with the same start offset.
PATTERNS = (
    CredentialPattern(
        "assign", SECRET, False, _SECRET_NAME + _ASSIGNMENT, "[A-Za-z0-9+/_.=-]+", 6
    ),
    CredentialPattern("access", IDENTIFIER, False, "", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, False, "", "[0-9a-f]{24,}"),
    CredentialPattern(
        "whole_assign", SECRET, False, _SECRET_NAME + _ASSIGNMENT, _WHOLE_VALUE, 6
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        True,
        f"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|account|app|key)_?(?:id|name)){_ASSIGNMENT}",
        "[A-Za-z0-9_.@+-]+",
        2,
    ),
    CredentialPattern(
        "passphrase", SECRET, True, _WEAK_LABEL, r"""[^\s"',;\[][^\s"',;]*""", 3
    ),
    CredentialPattern("whole_passphrase", SECRET, True, _WEAK_LABEL, _WHOLE_VALUE, 3),
    CredentialPattern(
        "opaque",
        OPAQUE,
        True,
        "",
        f"(?<!{_TOKEN})(?={_TOKEN}{{32}})(?={_TOKEN}*?[0-9]){_TOKEN}+=*",
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, True, "://", r"[^\s:/]++(?=:[^\s/]+@)", is_named=False
    ),
    CredentialPattern(
        "url_password", SECRET, True, r"://[^\s:/]*+:", r"[^\s/]+(?=@)", is_named=False
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        True,
        r"://(?:[^\s/]*@)?+",
        r"(?:[\w.-]+|\[[\w:.]+\])(?::\d{1,5})?",
        is_named=False,
    ),
    CredentialPattern(
        "server",
        ENDPOINT,
        True,
        f"(?<![A-Za-z])(?i:host(?:name)?|server){_ASSIGNMENT}",
        r"[A-Za-z0-9.:-]+",
        3,
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        True,
        "",
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?!\d)",
    ),
)
# These kinds are reported even if another pattern matched the same value.
BASE_KINDS = tuple(pattern.kind for pattern in PATTERNS[:3])

# Role pairs that confirm each other. (ENDPOINT, OPAQUE) is omitted because a random-looking string next to an address is
# usually just part of a URL.
COMPLEMENTARY_ROLES = ((IDENTIFIER, SECRET), (IDENTIFIER, OPAQUE), (ENDPOINT, SECRET))

# Prefilter: every weak pattern requires one of these characters, so most prose can skip the weak pattern scans.
_WEAK_HINT = "[0-9:=]"
_SCOPE_BREAK = r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n)"
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, value_start int>>"
_CHARS_PER_SLICE = 1024


def _find_pattern_matches(
    scope: Column, rank: int, pattern: CredentialPattern
) -> Column:
    """Return a pattern's leftmost matches, with offsets computed from the cumulative lengths of matches and gaps."""
    regex = F.lit(f"{pattern.label}({pattern.value})")

    def locate_matches(extracted: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start, value_start = (
                end - F.length(F.get(extracted[field], i))
                for field in ("matches", "values")
            )
            start = start if pattern.is_named else value_start
            fields = {
                "start": start,
                "rank": F.lit(rank),
                "end": end,
                "value_start": value_start,
            }
            return F.struct(*(column.alias(name) for name, column in fields.items()))

        segment_lengths = F.transform(
            extracted.matches,
            lambda match, i: F.length(F.get(extracted.gaps, i)) + F.length(match),
        )
        spans = F.transform(prefix_scan(segment_lengths), build_span)
        return F.filter(
            spans, lambda span: span.end - span.value_start >= pattern.min_length
        )

    extracted = F.struct(
        F.regexp_extract_all(scope, regex, 0).alias("matches"),
        F.regexp_extract_all(scope, regex, 1).alias("values"),
        F.split(scope, regex).alias("gaps"),
    )
    return F.when(F.rlike(scope, regex), let(extracted, locate_matches)).otherwise(
        F.array()
    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _find_candidate_matches(documents: DataFrame) -> DataFrame:
    """Return one row per pattern match, with its document ``key``, ``scope``, pattern ``rank`` and offsets."""

    def with_start_offsets(scopes: Column) -> Column:
        end_offsets = prefix_scan(
            F.transform(scopes, lambda scope: F.length(scope) + 1)
        )
        return F.zip_with(
            scopes,
            end_offsets,
            lambda body, end: F.struct(
                (end - F.length(body) - 1).alias("scope"), body.alias("body")
            ),
        )

    def match_patterns(weak: bool) -> Column:
        ranked_patterns = [
            (rank, pattern)
            for rank, pattern in enumerate(PATTERNS)
            if pattern.is_weak == weak
        ]
        return F.concat(
            *(
                _find_pattern_matches(F.col("body"), *ranked_pattern)
                for ranked_pattern in ranked_patterns
            )
        )

    keyed = documents.select(_document_key().alias("key"), "text")
    scopes = keyed.select(
        "key", F.inline(let(F.split("text", _SCOPE_BREAK), with_start_offsets))
    )
    weak_matches = F.when(
        scopes.body.rlike(_WEAK_HINT), match_patterns(weak=True)
    ).otherwise(F.array())
    matches = scopes.select(
        "key", "scope", F.inline(F.concat(match_patterns(weak=False), weak_matches))
    )
    return matches.withColumns(
        {name: F.col(name) + F.col("scope") for name in ("start", "end", "value_start")}
    )


def _get_pattern_field(field: str) -> Column:
    return F.get(
        F.array(*(F.lit(getattr(pattern, field)) for pattern in PATTERNS)),
        F.col("rank"),
    )


def _confirm_weak_matches(
    weak_matches: DataFrame, all_matches: DataFrame, max_distance: int
) -> DataFrame:
    """Keep the weak matches that have a complementary value within ``max_distance`` characters on either side.

    This is an interval join bucketed by that distance, so each match is compared only with nearby matches, regardless
    of the total match count.
    """

    def to_bucket(offset: Column) -> Column:
        return F.floor(offset / (max_distance + 1))

    def explode_buckets(matches: DataFrame, margin: int) -> DataFrame:
        offsets = (
            F.col("value_start") - margin,
            F.col("value_start"),
            F.col("end"),
            F.col("end") + margin,
        )
        buckets = F.explode(F.array_distinct(F.array(*map(to_bucket, offsets))))
        return matches.withColumn("role", _get_pattern_field("role")).withColumn(
            "stretch", buckets
        )

    bucket_conditions = [
        F.col(f"weak.{name}") == F.col(f"other.{name}")
        for name in ("key", "scope", "stretch")
    ]
    distance = F.expr(
        "greatest(other.value_start - weak.end, weak.value_start - other.end)"
    )
    role_pairs = [
        " ".join(roles) for pair in COMPLEMENTARY_ROLES for roles in (pair, pair[::-1])
    ]
    complement_conditions = [
        distance.between(0, max_distance),
        F.concat_ws(" ", "weak.role", "other.role").isin(role_pairs),
    ]
    weak_df = explode_buckets(weak_matches, max_distance).alias("weak")
    other_df = explode_buckets(all_matches, 0).alias("other")
    return weak_df.join(
        other_df, bucket_conditions + complement_conditions, "left_semi"
    ).select(*weak_matches.columns)


def _collect_spans_by_key(documents: DataFrame, max_distance: int) -> DataFrame:
    # If several patterns match the same value, keep the first one plus any BASE_KINDS. This also merges duplicate rows.
    by_value = _find_candidate_matches(documents).groupBy(
        "key", "scope", "value_start", "end"
    )
    ranked = by_value.agg(
        F.sort_array(F.collect_set(F.struct("rank", "start"))).alias("finds")
    )
    deduplicated = F.filter(
        "finds", lambda match, i: (i == 0) | (match["rank"] < len(BASE_KINDS))
    )
    matches = materialize(
        ranked.select("key", "scope", "value_start", "end", F.inline(deduplicated))
    )

    is_weak = _get_pattern_field("is_weak")
    confirmed = matches.filter(~is_weak).unionByName(
        _confirm_weak_matches(matches.filter(is_weak), matches, max_distance)
    )
    # A longer match of a confirmed secret may overlap the match that confirms it, but must still be redacted.
    is_secret = _get_pattern_field("role") == SECRET
    alternative_matches = matches.filter(is_weak & is_secret).join(
        confirmed.filter(is_secret), ["key", "value_start"], "left_semi"
    )
    reported = confirmed.unionByName(alternative_matches)
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", "rank", "end", "value_start", "kind"))
    )
    fields = ("kind", "start", "end", "value_start")
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return materialize(
        reported.withColumn("kind", _get_pattern_field("kind"))
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def find_credentials(documents: DataFrame, max_distance: int = 256) -> DataFrame:
    """Return each row's ``doc_id`` and credential ``spans``, each with ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by `PATTERNS`
    order. Strong matches are always reported. Weak matches are reported if a complementary match in the same scope is
    within ``max_distance`` characters, or if they are an alternative match of a reported secret. Matches have no maximum
    length. Except for `BASE_KINDS`, a match is dropped if an earlier pattern matched the same value.

    Null or empty texts have no spans, and very long texts are scanned in full. Rows with null ids and duplicate rows
    are preserved, each with the spans of its own text. Empty input returns no rows, and other columns are ignored.
    """
    keyed = documents.select(_document_key().alias("key"))
    joined = skew_safe_join(
        keyed, _collect_spans_by_key(documents, max_distance), "key", "left"
    )
    return joined.select(
        "key.doc_id", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span's value in ``text`` with ``mask``. Overlapping or adjacent values share a single mask."""

    def build_masked_text(
        slices: Column, intervals: Column, running_max_ends: Column
    ) -> Column:
        # Spark locates a code point by scanning from the start of the string, so extract the gaps from short slices.
        def get_substring(start: Column, end: Column) -> Column:
            first_slice, last_slice = (
                F.floor(offset / _CHARS_PER_SLICE).cast("int")
                for offset in (start, end)
            )
            joined_slices = F.array_join(
                F.slice(slices, first_slice + 1, last_slice - first_slice + 1), ""
            )
            return F.substring(joined_slices, start % _CHARS_PER_SLICE + 1, end - start)

        def emit_gap_and_mask(interval: Column, i: Column) -> Column:
            masked_until = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (interval.start > masked_until),
                F.concat(get_substring(masked_until, interval.start), F.lit(mask)),
            )

        return F.concat(
            F.array_join(F.transform(intervals, emit_gap_and_mask), ""),
            F.substr(text, F.array_max(running_max_ends) + 1),
        )

    def mask_intervals(intervals: Column) -> Column:
        slices = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHARS_PER_SLICE}}}"), 0)
        precomputed = F.struct(
            slices.alias("slices"),
            prefix_scan(intervals.end, F.greatest).alias("reach"),
        )
        return let(
            precomputed,
            lambda bound: build_masked_text(bound.slices, intervals, bound.reach),
        )

    intervals = F.transform(
        spans,
        lambda span: F.struct(span.value_start.alias("start"), span.end.alias("end")),
    )
    return let(F.sort_array(intervals), mask_intervals)


def redact_credentials(
    documents: DataFrame, mask: str = "[REDACTED]", max_distance: int = 256
) -> DataFrame:
    """Return all rows, replacing each value that `find_credentials` reports in the text with ``mask``.

    Labels such as ``password=`` are preserved. Texts without credentials, null texts and all other columns are unchanged.
    """
    joined = skew_safe_join(
        wrap_rows_in_struct(documents, key=_document_key()),
        _collect_spans_by_key(documents, max_distance),
        "key",
        "left",
    )
    text = F.col("document.text")
    redacted = F.when(
        F.isnotnull("spans"), _mask_spans(text, F.col("spans"), mask)
    ).otherwise(text)
    return joined.select(
        F.col("document").withField("text", redacted).alias("document")
    ).select("document.*")
