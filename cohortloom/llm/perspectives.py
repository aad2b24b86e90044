"""Render a conversation once per participant, with that participant as the assistant and the others as named users.

Messages use the ChatML format and are built entirely in Spark SQL:

    <|im_start|>user name=ana
    Is the ward open?<|im_end|>
    <|im_start|>assistant
    It is.<|im_end|>
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.documents import range_partitioned_running_total
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import earlier, cumulative_window
from cohortloom.runtime.scratch import materialize

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM_SPEAKER = "system"

_PART_KEYS = ("conversation", "part")
_TURN_ORDER_COLUMNS = ("unnumbered", "turn", "speaker", "text")
# Added to each turn's text length so that a part cannot hold an unbounded number of empty turns.
_TURN_OVERHEAD = 32


def _sanitize_message_markers(text: Column) -> Column:
    """Strip the pipes from ChatML markers in user content to prevent injection of forged turns."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _participant() -> Column:
    return F.nullif("speaker", F.lit(SYSTEM_SPEAKER))


def _render_turns(turns: DataFrame) -> DataFrame:
    """Render and concatenate turns per ``part`` and ``perspective``, with mask offsets relative to the part's start."""
    is_assistant = F.col("speaker").eqNullSafe(F.col("perspective"))
    name = F.concat(
        F.lit("name="),
        F.regexp_replace(_sanitize_message_markers(F.col("speaker")), r"\s", "_"),
    )
    role = F.when(is_assistant, "assistant").when(
        F.col("speaker") == SYSTEM_SPEAKER, SYSTEM_SPEAKER
    )
    role = role.otherwise(F.concat_ws(" ", F.lit("user"), name))
    body = F.concat(_sanitize_message_markers(F.col("text")), F.lit(MESSAGE_END))
    messages = turns.withColumn("body", body).withColumn(
        "message",
        F.concat(F.lit(MESSAGE_START), role, F.lit("\n"), "body", F.lit("\n")),
    )
    turn_window = Window.partitionBy(*_PART_KEYS, "perspective").orderBy(
        *_TURN_ORDER_COLUMNS
    )
    with_offsets = messages.withColumn(
        "end", F.sum(F.length("message")).over(cumulative_window(turn_window)) - 1
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return with_offsets.groupBy(*_PART_KEYS, "perspective").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "message"))).message, ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(is_assistant, span))).alias("mask"),
        F.count("*").alias("n_turns"),
    )


def _with_part_offsets(parts: DataFrame, start: Column) -> DataFrame:
    """Add each part's ``start`` offset within the full rendered conversation and shift its mask spans by that offset."""
    mask = F.transform(
        "mask",
        lambda span: F.struct(
            *((span[field] + start).alias(field) for field in ("start", "end"))
        ),
    )
    return parts.select(
        "conversation.conv_id",
        "perspective",
        "part",
        start.alias("start"),
        "text",
        mask.alias("mask"),
        "n_turns",
    )


def rotate_perspectives(
    conversations: DataFrame, speaker: str = "role", max_part_chars: int = 1_000_000
) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, ``text`` and the ``speaker`` column) once per participant.

    Each output row is one part of a ``conv_id`` rendered from one ``perspective``. It has ``text``, ``n_turns``, a
    ``start`` offset, and a loss ``mask`` of ``start``/``end`` spans covering that participant's text and end markers.
    All offsets are in code points from the beginning of the full rendered conversation, and ``end`` is exclusive.

    ``max_part_chars`` therefore affects neither the rendered text nor the masks. It only limits row and task size: a
    longer conversation is split into ascending ``part``s of about that size. A single turn is never split.

    ``system`` is not a participant, and a null speaker is an unnamed user; a conversation with only those returns no
    rows, as does empty input. Null text is treated as empty. Null turns sort last, with ties broken by speaker, then
    text. Rows are deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns = conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_size = F.length("text") + _TURN_OVERHEAD
    conversation_sizes = turns.groupBy("conversation").agg(
        F.sum(turn_size).alias("size")
    )
    oversized = materialize(
        conversation_sizes.filter(F.col("size") > max_part_chars).select("conversation")
    )

    def render_single_part(df: DataFrame) -> DataFrame:
        deduplicated = (
            df.repartition("conversation")
            .distinct()
            .withColumn("part", F.lit(0).cast("bigint"))
        )
        with_participants = deduplicated.withColumn(
            "cast",
            F.collect_set(_participant()).over(Window.partitionBy("conversation")),
        )
        return _with_part_offsets(
            _render_turns(
                with_participants.withColumn("perspective", F.explode("cast")).drop(
                    "cast"
                )
            ),
            F.expr("0L"),
        )

    def render_multipart(df: DataFrame) -> DataFrame:
        running_totals = range_partitioned_running_total(
            df.distinct(), ["conversation"], _TURN_ORDER_COLUMNS, turn_size
        )
        parts = running_totals.withColumn(
            "part", F.floor((F.col("running_total") - turn_size) / max_part_chars)
        )
        participants = materialize(
            df.select("conversation", _participant().alias("perspective"))
            .dropna()
            .distinct()
        )
        rendered = materialize(
            _render_turns(
                skew_safe_join(parts, participants, "conversation", skew_like=df)
            )
        )
        join_keys = [*_PART_KEYS, "perspective"]
        preceding_parts = earlier(
            Window.partitionBy("conversation", "perspective").orderBy("part")
        )
        offsets = materialize(
            rendered.select(
                *join_keys,
                F.zeroifnull(F.sum(F.length("text")).over(preceding_parts)).alias(
                    "start"
                ),
            )
        )
        return _with_part_offsets(
            skew_safe_join(rendered, offsets, join_keys, even=True), F.col("start")
        )

    if oversized.isEmpty():
        return render_single_part(turns)
    single_part_turns, multipart_turns = (
        skew_safe_join(turns, oversized, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    return render_single_part(single_part_turns).unionByName(
        render_multipart(multipart_turns)
    )
