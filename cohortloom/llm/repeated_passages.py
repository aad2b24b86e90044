"""Remove every passage that occurs more than once, using a prefix-partitioned suffix tree.

1. Scan the texts without shuffling them, and count the paths from `suffix_trees.select_suffixes`. A suffix with a
   unique path is a leaf near the root and is dropped.
2. Partition the remaining paths by variable-length prefix: extend a prefix one word at a time until its suffixes fit
   in a task's memory. Then pack whole prefixes into evenly sized groups (Mansour et al., VLDB 2011).
3. Fetch the words of each suffix's windows, shuffle them by group, and build each group's subtrees. Deep internal nodes
   identify the repeats, which are compared word by word.
4. Expand hot paths, such as those of boilerplate, to the full window depth instead. At that depth a group is a single
   node, so its leaves only need counting, which is done before the shuffle.
5. Merge each text's repeats into maximal spans and remove them.

Steps 3 and 5 share a single shuffle of the texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm import suffix_trees
from cohortloom.llm.arrays import let
from cohortloom.llm.documents import salt_duplicate_ids
from cohortloom.llm.hashing import hash_words
from cohortloom.llm.ragged import (
    Ragged,
    to_struct_lists,
    dictionary_encode_words,
    concat_ranges,
)
from cohortloom.llm.workers import iter_document_chunks, make_batched_text_udf
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import skew_safe_join
from cohortloom.operators.ranking import running_total
from cohortloom.runtime.scratch import materialize, new_scratch_path, scratch_step
from cohortloom.runtime.sizes import shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# A path is hot if its suffix count exceeds this fraction of the per-prefix limit.
_HOT_PATH_FRACTION = 1 / 4
# The initial prefix length is chosen to give each task roughly this many prefixes or more.
_PREFIXES_PER_TASK = 8
# Distinguishes rows even when ids are null or duplicated.
_JOIN_KEYS = ("digest", "id")
_MARKS_SCHEMA = "digest bigint, id bigint, first int, last int, is_repeat boolean"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>"


def _extract_suffixes(texts: DataFrame, window_size: int) -> DataFrame:
    def select_chunk_suffixes(chunk: pa.Array) -> pa.ListArray:
        words, vocabulary = dictionary_encode_words(chunk)
        suffixes = suffix_trees.select_suffixes(
            Ragged(hash_words(vocabulary)[words.values], words.offsets), window_size
        )
        window_fields = {
            name: getattr(suffixes, name).astype(np.int32)
            for name in ("first", "lead", "n_windows")
        }
        return to_struct_lists(
            suffixes.row, len(chunk), path=suffixes.path, **window_fields
        )

    suffixes_udf = make_batched_text_udf(
        texts.sparkSession,
        select_chunk_suffixes,
        "array<struct<path bigint, first int, lead int, n_windows int>>",
    )
    return texts.select(
        "digest", F.zeroifnull("given_id").alias("id"), F.inline(suffixes_udf("text"))
    )


def _join_texts(texts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``texts`` to ``other``, always shuffling the same columns on the same keys so Spark reuses the exchange."""
    join_condition = (F.col("digest") == F.col("its_digest")) & (
        F.zeroifnull("given_id") == F.col("id")
    )
    return texts.join(
        other.withColumnRenamed("digest", "its_digest").hint("merge"),
        join_condition,
        how,
    )


def partition_paths(
    paths: DataFrame, depth: int, max_size: int, min_prefix_length: int = 1
) -> DataFrame:
    """Assign each ``path`` of ``depth`` words the shortest ``prefix`` whose total ``count`` fits in ``max_size``.

    Prefixes have at least ``min_prefix_length`` words, unless the paths are shorter. Hot paths get a null prefix.
    """
    is_hot = F.col("count") > _HOT_PATH_FRACTION * max_size
    assigned = [paths.filter(is_hot)]
    pending = paths.filter(~is_hot)
    for remaining_words in range(max(depth - min_prefix_length, 0), -1, -1):
        pending = pending.withColumn(
            "prefix", F.shiftright("path", suffix_trees.BITS_PER_WORD * remaining_words)
        )
        prefix_sizes = pending.groupBy("prefix").agg(F.sum("count").alias("size"))
        oversized = materialize(
            prefix_sizes.filter(F.col("size") > max_size).select("prefix")
        )
        if oversized.isEmpty():
            break
        assigned.append(skew_safe_join(pending, oversized, "prefix", "left_anti"))
        pending = materialize(skew_safe_join(pending, oversized, "prefix", "left_semi"))
    return union_all([*assigned, pending]).select("path", "count", "prefix")


def group_paths(
    paths: DataFrame, depth: int, group_size: int, n_tasks: int
) -> DataFrame:
    """Assign each ``path`` to a ``group`` of whole prefixes whose total ``count`` fits in ``group_size``.

    Adding a word splits a prefix into many small ones, so prefixes are bucketed by running total into equal-sized
    groups, numbered from 0. There are about ``n_tasks`` groups, or more if the size limit requires it. Hot paths get a
    null group.
    """
    # A prefix belongs to the bucket it starts in, and may overflow that bucket by up to its own size.
    half_size = max(group_size // 2, 1)
    min_prefix_length = (
        math.log2(_PREFIXES_PER_TASK * n_tasks) / suffix_trees.BITS_PER_WORD
    )
    prefixed_paths = materialize(
        partition_paths(paths, depth, half_size, math.ceil(min_prefix_length))
    )
    prefix_sizes = (
        prefixed_paths.dropna(subset="prefix")
        .groupBy("prefix")
        .agg(F.sum("count").alias("size"))
    )
    cumulative_sizes = running_total(
        prefix_sizes, [], F.col("prefix") % n_tasks, ["prefix"], F.col("size")
    )
    group_expr = f"int((running_total - size) div least({half_size}, ceil(group_total / {n_tasks}))) AS `group`"
    groups = materialize(cumulative_sizes.selectExpr("prefix", group_expr))
    return skew_safe_join(prefixed_paths, groups, "prefix", "left").select(
        "path", "group"
    )


def _group_suffixes(texts: DataFrame, window_size: int, group_size: int) -> DataFrame:
    """Collect each text's ``suffixes`` with non-unique paths, tagged by ``group``. Texts with none are omitted."""
    spark = texts.sparkSession
    scratch_path = new_scratch_path(spark)
    with scratch_step(spark):
        suffixes = materialize(_extract_suffixes(texts, window_size))
        shared_paths = materialize(suffixes.groupBy("path").count().filter("count > 1"))
        groups = group_paths(
            shared_paths,
            suffix_trees.get_path_depth(window_size),
            group_size,
            shuffle_partitions(spark),
        )
        # Deduplicate, because identical rows share a join key and each will fetch the words of all these suffixes.
        suffix_set = F.collect_set(F.struct("group", "first", "lead", "n_windows"))
        grouped_suffixes = (
            skew_safe_join(suffixes, materialize(groups), "path")
            .groupBy(*_JOIN_KEYS)
            .agg(suffix_set.alias("suffixes"))
        )
        grouped_suffixes.write.parquet(scratch_path)
    return spark.read.schema(grouped_suffixes.schema).parquet(scratch_path)


def _extract_passages(
    texts: DataFrame, grouped_suffixes: DataFrame, window_size: int, crowded: bool
) -> DataFrame:
    """Return one row per suffix, with the words of its windows as ``passage``.

    Selects the suffixes on hot paths if ``crowded`` is true, and the remaining suffixes otherwise.
    """

    def with_passage(suffix: Column, words: Column) -> Column:
        passage_words = F.slice(
            words, suffix["first"] + 1, suffix.n_windows + window_size - 1
        )
        return suffix.withField(
            "passage", passage_words if crowded else F.array_join(passage_words, " ")
        )

    selected = grouped_suffixes.withColumn(
        "suffixes",
        F.filter("suffixes", lambda suffix: suffix.group.isNull() == crowded),
    )
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    passages = let(
        words,
        lambda bound_words: F.transform(
            "suffixes", lambda suffix: with_passage(suffix, bound_words)
        ),
    )
    return _join_texts(texts, selected.filter("size(suffixes) > 0")).select(
        *_JOIN_KEYS, F.inline(passages)
    )


def _mark_repeats_from_subtrees(passages: DataFrame, window_size: int) -> DataFrame:
    def find_group_repeats(group: pa.Table) -> pa.Table:
        words, _ = dictionary_encode_words(
            group["passage"].cast(pa.large_string()).combine_chunks()
        )
        first, last = suffix_trees.find_repeated_windows(
            words, group["lead"].to_numpy(), window_size
        )
        positions = (
            (group["first"].to_numpy() + offsets).astype(np.int32)
            for offsets in (first, last)
        )
        columns = [*group.select(_JOIN_KEYS).columns, *positions, last >= 0]
        return pa.table(columns, [*_JOIN_KEYS, "first", "last", "is_repeat"]).filter(
            last >= 0
        )

    # Assign groups round-robin: with about one group per task, hash partitioning would give some tasks several.
    repartitioned = passages.drop("n_windows").repartitionById(
        shuffle_partitions(passages.sparkSession), "group"
    )
    return repartitioned.groupBy("group").applyInArrow(
        find_group_repeats, _MARKS_SCHEMA
    )


def _mark_repeats_from_counts(
    passages: DataFrame, grouped_suffixes: DataFrame, window_size: int
) -> DataFrame:
    """Mark all windows on hot paths as repeats, then add overriding non-repeat marks for those that occur only once."""
    windows = passages.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    )
    window_hashes = (
        F.xxhash64(F.lit(seed), F.slice("passage", F.col("shift") + 1, window_size))
        for seed in range(2)
    )
    window_counts = windows.groupBy(*window_hashes).agg(
        F.count("*").alias("n_leaves"),
        *(F.max(name).alias(name) for name in _JOIN_KEYS),
        F.expr("max(first + shift) AS at"),
    )
    unique_windows = window_counts.filter("n_leaves = 1").selectExpr(
        *_JOIN_KEYS, "at", "at", "false"
    )
    hot_suffixes = grouped_suffixes.select(*_JOIN_KEYS, F.inline("suffixes")).filter(
        F.isnull("group")
    )
    return hot_suffixes.selectExpr(
        *_JOIN_KEYS, "first", "first + n_windows - 1", "true"
    ).union(unique_windows)


def _find_word_offsets(text_bytes: Ragged) -> Ragged:
    """Return the start of each text's words as byte offsets into the concatenated texts."""
    after_space = np.concatenate([[True], _IS_SPACE[text_bytes.values]])
    is_in_word = ~after_space[1:]
    after_space[text_bytes.offsets] = True
    starts = np.flatnonzero(is_in_word & after_space[:-1])
    return Ragged(starts, np.searchsorted(starts, text_bytes.offsets))


def _find_maximal_repeats(
    words: Ragged, marks: pa.ListArray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge marked windows into maximal spans, and return their rows, starts and ends in the flattened ``words``."""
    first, last, is_repeat = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten().flatten()
    )
    mark_starts = first + np.repeat(
        words.offsets[:-1], marks.value_lengths().fill_null(0).to_numpy()
    )
    repeat_mask = np.zeros(len(words.values), bool)
    repeat_mask[concat_ranges(mark_starts, last - first + 1)] = True
    repeat_mask[mark_starts[~is_repeat]] = False
    starts = np.flatnonzero(repeat_mask)
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window_size
    )
    return (
        rows[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window_size,
    )


def _remove_marked_spans(
    texts: pa.Array, doc_marks: pa.StructArray, window_size: int
) -> pa.RecordBatch:
    text_bytes, (doc_ids, marks) = Ragged.from_binary(texts), doc_marks.flatten()
    words = _find_word_offsets(text_bytes)
    rows, starts, ends = _find_maximal_repeats(words, marks, window_size)
    byte_offsets = np.append(words.values, len(text_bytes.values))
    keep_mask = np.ones(len(text_bytes.values), bool)
    keep_mask[
        concat_ranges(
            byte_offsets[starts],
            np.minimum(byte_offsets[ends], text_bytes.offsets[rows + 1])
            - byte_offsets[starts],
        )
    ] = False
    start, end = (
        (positions - words.offsets[rows]).astype(np.int32)
        for positions in (starts, ends)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": text_bytes.keep(keep_mask).to_binary().cast(pa.string()),
            "n_words": words.lengths,
            "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            "removed": to_struct_lists(rows, len(texts), start=start, end=end),
        }
    )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, group_size: int = 65_536
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that occurs more than once in the corpus.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed``, and the ``removed`` spans as ``start``
    and ``end`` word indices (zero-based, end exclusive). Words are compared exactly, ignoring the whitespace between
    them. Each span is removed with its trailing whitespace, and the rest of the text is unchanged. ``group_size`` limits
    the number of leaves per subtree and does not affect the result.

    All occurrences are removed, including those within one document, so no tiebreaking is needed. Windows are matched
    against the original input. A null text is treated as empty, and long texts are not truncated. Each row is a separate
    document, even if its id is null or duplicated, so duplicate rows count as repeats of each other. Empty input returns
    no rows. Other columns are ignored.
    """
    salted = salt_duplicate_ids(documents).withColumnRenamed("doc_id", "given_id")
    texts = salted.select(
        F.xxhash64("given_id", "text", "copy").alias("digest"), "given_id", "text"
    )
    grouped_suffixes = _group_suffixes(texts, min_words, group_size)
    marks = _mark_repeats_from_subtrees(
        _extract_passages(texts, grouped_suffixes, min_words, crowded=False), min_words
    ).union(
        _mark_repeats_from_counts(
            _extract_passages(texts, grouped_suffixes, min_words, crowded=True),
            grouped_suffixes,
            min_words,
        )
    )
    marks_by_text = marks.groupBy(*_JOIN_KEYS).agg(
        F.collect_set(F.struct("first", "last", "is_repeat")).alias("marks")
    )
    marked_texts = _join_texts(texts, marks_by_text, "left")

    def clean_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_marked_spans(chunk, doc_marks, min_words)
            for doc_marks, chunk in iter_document_chunks(batches, beside="found")
        )

    return marked_texts.select(
        "text", F.struct("given_id", "marks").alias("found")
    ).mapInArrow(clean_partition, _CLEANED_SCHEMA)
