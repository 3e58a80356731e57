"""Exact deduplication with counting quotient filters.

Each partition counts short fingerprints of its texts in filters, and only the filters are shuffled
and merged. A document whose fingerprint occurs once is unique. The remaining candidates are compared
byte by byte, so a fingerprint collision adds work but never drops a unique document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.quotient_filter import QuotientFilter
from vitalframe.llm.staging import with_hash_join_hint, get_shuffle_partitions, stored
from vitalframe.llm.texts import coalesce_batches, collapse_whitespace, text_or_empty
from vitalframe.operators.skew import adaptive_skew_join

FINGERPRINT_BITS = 48
FILTER_CAPACITY = 1_000_000


def find_exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are compared after collapsing each whitespace run to one space; null is treated as empty.
    A group's ``keep_id`` is its smallest ``doc_id``. Duplicate rows all count towards
    ``group_size`` and get the same result. A row with a null ``doc_id`` forms its own group and is
    kept. Other columns are ignored.
    """
    digests = _compute_digests(docs)
    candidate_ids = _find_duplicate_candidates(digests, fingerprint_bits)
    unique_docs = digests.join(candidate_ids, "doc_id", "left_anti").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    texts = docs.join(candidate_ids, "doc_id", "left_semi").select(
        "doc_id", _normalized_text().alias("text")
    )
    texts = stored(texts, "possible-copies")
    groups = texts.groupBy("text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = adaptive_skew_join(
        texts, groups.withColumn("digest", _digest(F.col("text"))), ["text"]
    )
    return unique_docs.unionByName(verified.drop("text")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return the kept row of each group from ``find_exact_duplicate_groups``, unchanged.

    If that row occurs more than once, only one copy is returned.
    """
    candidate_ids = _find_duplicate_candidates(_compute_digests(docs), fingerprint_bits)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    # Applying the same filter before both joins lets them reuse one shuffle of the texts.
    rows_with_id = rows.filter(F.col("doc_id").isNotNull())
    deduplicated = (
        rows_with_id.join(candidate_ids, "doc_id", "left_semi")
        .groupBy(collapse_whitespace(F.coalesce("row.text", F.lit(""))))
        .agg(F.min_by("row", "doc_id").alias("row"))
    )
    unique_docs = rows_with_id.join(candidate_ids, "doc_id", "left_anti")
    null_id_docs = docs.filter(F.col("doc_id").isNull())
    return (
        unique_docs.select("row.*")
        .union(deduplicated.select("row.*"))
        .union(null_id_docs)
    )


def _normalized_text() -> Column:
    return collapse_whitespace(text_or_empty())


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return stored(
        docs.select("doc_id", _digest(_normalized_text()).alias("digest")),
        "text-digests",
    )


def _find_duplicate_candidates(digests: DataFrame, bits: int) -> DataFrame:
    """Return the ids of documents whose fingerprint occurs more than once in the merged filters."""
    if not 2 <= bits <= 56:
        raise ValueError("fingerprints have 2 to 56 bits")
    num_shards = max(
        get_shuffle_partitions(digests.sparkSession),
        -(-digests.count() // FILTER_CAPACITY),
    )

    def read_uint56(start: int) -> Column:
        return F.conv(F.hex(F.substring("digest", start, 7)), 16, 10).cast("long")

    fingerprints = digests.select(
        "doc_id",
        (read_uint56(8) % num_shards).alias("shard"),
        F.shiftright(read_uint56(1), 56 - bits).alias("fingerprint"),
    )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 4 * FILTER_CAPACITY):
            batch = batch.sort_by("shard")
            shard_ids, offsets = np.unique(batch["shard"].to_numpy(), return_index=True)
            shard_fingerprints = np.split(batch["fingerprint"].to_numpy(), offsets[1:])
            filters = [
                QuotientFilter.of(values, bits).to_bytes()
                for values in shard_fingerprints
            ]
            yield pa.record_batch({"shard": shard_ids, "filter": filters})

    def find_shard_duplicates(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter.from_bytes(data) for data in table["filter"].to_pylist()
        ]
        values, counts = QuotientFilter.merge(filters).items()
        duplicates = values[counts > 1]
        return pa.table(
            {
                "shard": np.full(len(duplicates), key[0].as_py()),
                "fingerprint": duplicates,
            }
        )

    duplicate_fingerprints = (
        fingerprints.drop("doc_id")
        .mapInArrow(build_filters, "shard long, filter binary")
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, "shard long, fingerprint long")
    )
    duplicate_fingerprints = with_hash_join_hint(
        stored(duplicate_fingerprints, "repeated-fingerprints")
    )
    candidate_ids = fingerprints.join(
        duplicate_fingerprints, ["shard", "fingerprint"], "left_semi"
    ).select("doc_id")
    return with_hash_join_hint(stored(candidate_ids, "suspected-ids"))
