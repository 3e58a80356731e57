"""Substring deduplication across documents using prefix-partitioned suffix trees.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011). See ``suffix_trees`` for anchors and subtrees.

1. Count anchors by seed. A suffix whose seed occurs in only one document cannot be part of a
   cross-document repeat, so its words are never shuffled.
2. Extract the remaining suffixes, truncated to one window, and deduplicate them within each task.
3. Extend prefixes until the suffixes of each prefix fit in memory.
4. Build the subtrees for each group of prefixes and read the repeats from their deep nodes. The
   subtrees compare actual words, so hashes only affect partitioning, never what is removed.
5. Join the repeats back to their documents and merge them into maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitalframe.llm.staging import (
    Stage,
    with_hash_join_hint,
    get_shuffle_partitions,
    stored,
    workspace,
)
from vitalframe.llm.suffix_trees import (
    find_anchors,
    find_maximal_repeats,
    get_seed_length,
)
from vitalframe.llm.texts import (
    apply_arrow_kernel,
    iter_text_slices,
    text_or_empty,
    expand_struct,
)
from vitalframe.operators.skew import adaptive_skew_join

WINDOW_WORDS = 50
MAX_SUFFIXES_PER_GROUP = 50_000

# The text hash distinguishes rows that share a doc_id.
_DOC_KEY = ["doc_id", "text_hash"]
_ANCHORS_SCHEMA = (
    "doc_id long, text_hash int, seed long, position int, n_before int, n_from int"
)
_REPEATS_SCHEMA = (
    "doc_id long, text_hash int, positions array<int>, n_before int, n_from int"
)
_LEAVES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "n_before": pa.int32(),
        "n_from": pa.int32(),
        "crowded": pa.bool_(),
        "before": pa.binary(),
        "suffix": pa.binary(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    All rows are returned. ``text`` holds the remaining text with its original whitespace,
    ``n_words`` the original word count, and ``n_removed`` the number of words removed. ``removed``
    lists the maximal removed passages as word offsets from ``start`` to ``end`` (exclusive).

    Windows are compared on the input text. Null text stays null. Repeats within a document, or
    among rows that share a ``doc_id``, are kept. Rows with a null ``doc_id`` are left unchanged and
    do not affect other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("text_hash"),
        F.col("text").cast("binary"),
    ).dropna()
    with workspace(docs.sparkSession) as stage:
        anchors = stage(_extract_anchors(texts, window))
        # Use smaller groups for small inputs so that every partition gets work.
        balanced_size = anchors.count() // (
            4 * get_shuffle_partitions(docs.sparkSession)
        )
        limit = min(group_suffixes, max(balanced_size, 256))
        leaves = stage(
            _build_suffix_leaves(texts, _find_shared_anchors(anchors, limit), window)
        )
        is_known_repeat = F.col("suffix").isNull()
        partitioned = _add_prefix_hashes(
            leaves.where(~is_known_repeat), window, limit, stage
        )
        repeats = _repeats(partitioned, window, group_suffixes).unionByName(
            leaves.where(is_known_repeat).drop("crowded", "before", "suffix")
        )
        spans = stored(_collect_spans_by_document(repeats), "repeated-spans")

    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.hash("text").alias("text_hash")
    )
    joined = rows.join(spans.hint("shuffle_hash"), _DOC_KEY, "left")
    with_spans = joined.select(
        F.col("row").withField("removed", F.col("spans")).alias("row")
    )
    columns = text_or_empty().cast("binary"), F.col("removed"), F.col("text").isNull()
    removal_result = apply_arrow_kernel(
        lambda: _remove_spans_batch, _REMOVAL_RESULT_TYPE, *columns
    )
    return expand_struct(with_spans.select("row.*"), removal_result)


def _extract_anchors(texts: DataFrame, window: int) -> DataFrame:
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                chunk = batch[row_slice]
                row_idx, anchors = find_anchors(chunk["text"].to_pylist(), window)
                yield pa.record_batch(
                    {name: chunk[name].take(row_idx) for name in _DOC_KEY} | anchors
                )

    return texts.mapInArrow(extract_partition, _ANCHORS_SCHEMA)


def _find_shared_anchors(anchors: DataFrame, limit: int) -> DataFrame:
    """Collect each document's anchors whose seed also anchors a window of another document."""
    shared_seeds = (
        anchors.groupBy("seed")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.count("*") > limit).alias("crowded"),
        )
        .where("shared")
    )
    anchor = F.struct("position", "n_before", "n_from", "crowded")
    return (
        adaptive_skew_join(anchors, shared_seeds.hint("shuffle_hash"), ["seed"])
        .repartition(*_DOC_KEY)
        .groupBy(*_DOC_KEY)
        .agg(F.collect_set(anchor).alias("anchors"))
    )


def _build_suffix_leaves(
    texts: DataFrame, anchors: DataFrame, window: int
) -> DataFrame:
    """Return one row per distinct suffix of a document, omitting the words of known repeats."""

    def iter_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        min_doc_ids: dict[tuple, int] = {}
        for batch in batches:
            for row in batch.sort_by("doc_id").to_struct_array():
                doc_id, text_hash, text, doc_anchors = row.as_py().values()
                for leaf, positions in _collect_suffix_positions(
                    text, doc_anchors, window
                ).items():
                    if min_doc_ids.get(leaf, doc_id) < doc_id:
                        yield doc_id, text_hash, positions, *leaf[:3], None, None
                    else:
                        min_doc_ids[leaf] = doc_id
                        yield doc_id, text_hash, positions, *leaf
                if len(min_doc_ids) > 2 * MAX_SUFFIXES_PER_GROUP:
                    min_doc_ids.clear()

    def iter_leaf_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_leaf_rows(batches)
        while chunk := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_LEAVES_SCHEMA))
            )

    joined = texts.join(anchors.hint("shuffle_hash"), _DOC_KEY)
    return joined.mapInArrow(iter_leaf_batches, from_arrow_schema(_LEAVES_SCHEMA))


def _collect_suffix_positions(
    text: bytes, anchors: list[dict], window: int
) -> dict[tuple, list[int]]:
    """Map each distinct ``(n_before, n_from, crowded, before, suffix)`` in a text to its positions.

    The suffixes of a skewed (``crowded``) seed cannot be partitioned by prefix if they differ only
    in their preceding words, so each window of such a seed is emitted as a separate suffix.
    """
    words = text.split()
    positions_by_leaf: dict[tuple, list[int]] = {}
    for anchor in anchors:
        position, n_before, n_from, is_skewed = anchor.values()
        starts = range(position, position + 1)
        if is_skewed:
            starts = range(position - n_before, position + n_from - window + 1)
            n_before, n_from = 0, window
        for start in starts:
            before = b" ".join(words[start - n_before : start][::-1])
            suffix = b" ".join(words[start : start + n_from])
            positions_by_leaf.setdefault(
                (n_before, n_from, is_skewed, before, suffix), []
            ).append(start)
    return positions_by_leaf


def _add_prefix_hashes(
    leaves: DataFrame, window: int, limit: int, stage: Stage
) -> DataFrame:
    """Add the hash of the shortest prefix of 1, 2, 4, ... words with at most ``limit`` leaves.

    Only duplicates of a full window can exceed the limit, and those are already deduplicated
    within each task.

    All leaves of a non-skewed seed must land in the same partition, because their repeats may lie
    mostly in the preceding words. Their prefix therefore never extends beyond the seed. They are
    counted and grouped separately from the windows of skewed (``crowded``) seeds, which can start
    with the same words.
    """

    def hash_prefix(n_words: Column) -> Column:
        prefix = F.call_function("substring_index", "suffix", F.lit(" "), n_words)
        return F.xxhash64("crowded", n_words, prefix)

    prefix_lengths = [1 << power for power in range((window - 1).bit_length())]
    oversized = stage(
        leaves.withColumn("words", F.explode(F.lit(prefix_lengths).cast("array<int>")))
        .where(F.col("crowded") | (F.col("words") < get_seed_length(window)))
        .groupBy("words", hash_prefix(F.col("words")).alias("prefix"))
        .count()
        .where(F.col("count") > limit)
        .drop("count")
    )
    leaves = leaves.withColumn("prefix", hash_prefix(F.lit(1)))
    for prefix_length, count in sorted(oversized.groupBy("words").count().collect()):
        to_extend = with_hash_join_hint(
            oversized.where(F.col("words") == prefix_length), count
        )
        extended_hash = F.when(
            F.col("words").isNotNull(), hash_prefix(F.lit(2 * prefix_length))
        )
        leaves = (
            leaves.join(to_extend, "prefix", "left")
            .withColumn("prefix", F.coalesce(extended_hash, "prefix"))
            .drop("words")
        )
    return leaves


def _repeats(leaves: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _rebatch_by_prefix(batches, group_suffixes // 2):
            before = group["before"].combine_chunks()
            suffixes = group["suffix"].combine_chunks()
            n_before, n_from = find_maximal_repeats(
                before, suffixes, group["doc_id"].to_numpy(), window
            )
            result = group.select([*_DOC_KEY, "positions"])
            result = result.append_column("n_before", [n_before]).append_column(
                "n_from", [n_from]
            )
            yield from result.filter(n_from > 0).to_batches()

    return (
        leaves.drop("n_before", "n_from", "crowded")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(search_partition, _REPEATS_SCHEMA)
    )


def _rebatch_by_prefix(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Regroup prefix-sorted batches into tables of about ``rows`` rows, never splitting a prefix."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        table = pa.Table.from_batches(pending)
        if len(table) > rows and (
            split_idx := pc.index(table["prefix"], table["prefix"][-1]).as_py()
        ):
            yield table[:split_idx]
            pending = table[split_idx:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _collect_spans_by_document(repeats: DataFrame) -> DataFrame:
    position = F.col("position")
    span = F.array(position - F.col("n_before"), position + F.col("n_from"))
    return (
        repeats.withColumn("position", F.explode("positions"))
        .select(*_DOC_KEY, span.alias("span"))
        .repartition(*_DOC_KEY)
        .groupBy(*_DOC_KEY)
        .agg(F.flatten(F.collect_set("span")).alias("spans"))
    )


def _remove_spans_batch(
    texts: pa.Array, spans: pa.Array, is_null: pa.Array
) -> pa.Array:
    results = []
    for text, doc_spans, text_is_null in zip(
        texts.to_pylist(), spans, is_null.to_pylist()
    ):
        if doc_spans.is_valid:
            results.append(
                _remove_spans(text, doc_spans.values.to_numpy().reshape(-1, 2))
            )
        else:
            results.append((None if text_is_null else text, len(text.split()), 0, []))
    return pa.array(results, pa.struct(_REMOVAL_RESULT_TYPE))


def _remove_spans(text: bytes, spans: np.ndarray) -> tuple:
    """Merge overlapping or adjacent spans, then remove each with its trailing whitespace."""
    starts, ends = spans[np.argsort(spans[:, 0])].T
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]

    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(text)])
    remaining_text = b"".join(text[start:end] for start, end in retained_ranges)
    passages = list(zip(starts.tolist(), ends.tolist()))
    return remaining_text, len(word_starts) - 1, int((ends - starts).sum()), passages
