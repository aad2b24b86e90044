"""Reassemble CSV records with line breaks inside quoted fields, without reading a whole file in a single task.

Whether a line ends inside quotes depends only on its text and on whether it starts inside quotes. The end states for
both start states are computed for all lines in parallel, then composed with a prefix scan, first within each block of
lines and then across the blocks of a file (Ge et al., SIGMOD 2019). In a well-formed file this is the running quote
parity. A line that can neither continue nor close an open record marks that record as malformed and is parsed as a new
one. An unbalanced quote therefore does not corrupt the rest of the file, and malformed records are detected without
collecting their lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortloom.functions.text import FIELD_PATTERN, QUOTED_CONTENT_PATTERN
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import running_total, cumulative_window
from cohortloom.runtime.scratch import materialize

LINES_PER_BLOCK = 100_000

_UNCLOSED_FIELD_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}'
# Patterns for the first, middle and last lines of a correctly quoted multiline record.
_LINE_PATTERNS = {
    "opens": rf"\A{_UNCLOSED_FIELD_PATTERN}\z",
    "goes_on": rf'\A{QUOTED_CONTENT_PATTERN}(?:",{_UNCLOSED_FIELD_PATTERN})?\z',
    "closes": rf'\A{QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z',
}
# Whether a line ends inside quotes, for each start state.
_ENDS_IN_QUOTES = {
    "from_outside": "opens",
    "from_inside": "goes_on OR (opens AND NOT closes)",
}


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the state transitions in window order, giving the cumulative end state for each start state.

    A transition preserves, flips or resets the state, so only the last reset and any later flips affect the result.
    """
    is_flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(
            cumulative_window(window)
        )
        % 2
        == 1
    )
    last_reset = F.last(
        F.expr("if(from_outside = from_inside, from_inside != flipped, NULL)"),
        ignorenulls=True,
    )
    scanned_df = transitions.withColumn("flipped", is_flipped).withColumn(
        "settled", last_reset.over(cumulative_window(window))
    )
    end_states = (
        F.coalesce("settled", F.lit(starts_inside)) != F.col("flipped")
        for starts_inside in (False, True)
    )
    return scanned_df.withColumns(dict(zip(_ENDS_IN_QUOTES, end_states))).drop(
        "flipped", "settled"
    )


def _find_record_boundaries(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the lines that open a multiline record (``is_start`` is true) and the lines that close one."""
    block_key = [*file_key, "block"]
    block_window = Window.partitionBy(*block_key).orderBy("line_no")
    file_window = Window.partitionBy(*file_key).orderBy("block")
    quoted_lines = lines.filter(F.col("line_text").contains('"')).select(
        *file_key,
        F.expr(f"line_no div {LINES_PER_BLOCK} AS block"),
        "line_no",
        *(
            F.col("line_text").rlike(pattern).alias(name)
            for name, pattern in _LINE_PATTERNS.items()
        ),
    )
    local_states = _accumulate_quote_states(
        quoted_lines.withColumns(
            {name: F.expr(rule) for name, rule in _ENDS_IN_QUOTES.items()}
        ),
        block_window,
    )
    block_transitions = local_states.groupBy(*block_key).agg(
        *(F.max_by(name, "line_no").alias(name) for name in _ENDS_IN_QUOTES)
    )
    entry_states = _accumulate_quote_states(block_transitions, file_window).select(
        *block_key,
        F.lag("from_outside", default=False).over(file_window).alias("entry"),
    )
    states = local_states.join(entry_states, block_key).withColumn(
        "inside", F.expr("if(entry, from_inside, from_outside)")
    )
    states = states.withColumn(
        "is_end",
        F.col("closes") & F.coalesce(F.lag("inside").over(block_window), "entry"),
    )
    return materialize(
        states.filter("opens OR is_end").select(
            *block_key, "line_no", F.expr("NOT is_end AS is_start")
        )
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def join_quoted_lines(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Merge numbered lines, split on line feeds, into records with their first ``line_no`` and their ``n_lines``.

    A record's ``line_text`` keeps all line breaks except the trailing one. A line whose quote is never properly closed
    becomes its own record, and parsing resumes on the next line. Only the text of correctly quoted multiline records is
    aggregated. No other text is shuffled, provided the line numbers of those records are small enough to broadcast.
    """
    boundaries = _find_record_boundaries(lines, file_key)
    numbered_boundaries = running_total(
        boundaries, file_key, F.col("block"), ["line_no"], F.col("is_start").cast("int")
    )
    span_aggs = F.min("line_no").alias("start"), F.max("line_no").alias("end")
    spans = (
        numbered_boundaries.groupBy(*file_key, "running_total")
        .agg(*span_aggs)
        .filter("start < end")
    )
    span_line_numbers = materialize(
        spans.select(
            *file_key, "start", F.explode(F.sequence("start", "end")).alias("line_no")
        )
    )
    single_lines, multiline_parts = (
        skew_safe_join(lines, span_line_numbers, [*file_key, "line_no"], how, even=True)
        for how in ("left_anti", "inner")
    )

    sorted_texts = F.sort_array(
        F.collect_list(F.struct("line_no", "line_text"))
    ).line_text
    grouped_df = (
        multiline_parts.groupBy(*file_key, "start")
        .agg(sorted_texts.alias("texts"))
        .withColumnRenamed("start", "line_no")
    )
    multiline_records = grouped_df.withColumns(
        {"line_text": F.array_join("texts", "\n"), "n_lines": F.size("texts")}
    ).drop("texts")
    records = multiline_records.unionByName(
        single_lines.withColumn("n_lines", F.lit(1))
    )
    return records.withColumn("line_text", _strip_carriage_return(F.col("line_text")))
