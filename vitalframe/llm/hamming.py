"""Find edges between 64-bit fingerprints within a small Hamming distance by multi-index hashing.

See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints
within distance d are within d // 2 in one of their two halves. Each half is therefore indexed in a
hash table, each fingerprint probes the Hamming ball of that radius around its own half, and the
candidates are verified on all bits.

Many near-duplicates can hash to the same bucket. Oversized buckets are recursively re-indexed on the
bits that their members don't already share, which keeps the number of comparisons small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import Stage
from vitalframe.llm.texts import sizes_to_element_indices
from vitalframe.operators.skew import adaptive_skew_join

BUCKET_SIZE = 512
_MAX_COMPARISONS = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    stage: Stage,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. A bucket emits at most one edge per member,
    regardless of how many of its pairs are within the distance.
    """
    rows = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("bucket"),
        F.col("fingerprint").alias("rest"),
        F.lit(True).alias("is_entry"),
    )
    edge_dfs, width = [], 32
    while True:
        members = stage(
            _with_bucket_sizes(
                stage(_find_candidate_buckets(rows, width, max_distance // 2))
            )
        )
        # With one bit left a bucket has at most two entries, so it is cheap to salt its probes.
        is_oversized = (F.col("size") > bucket_size) & F.lit(width > 1)
        edge_dfs.append(
            _verify_candidates(members.filter(~is_oversized), max_distance, bucket_size)
        )
        rows = members.filter(is_oversized).drop("size")
        width = width // 2
        if rows.isEmpty():
            return reduce(DataFrame.union, edge_dfs)


def _find_candidate_buckets(rows: DataFrame, width: int, radius: int) -> DataFrame:
    """Index both halves of ``rest`` and return the entries and matching probes by bucket."""
    mask = (1 << width) - 1
    low = F.col("rest").bitwiseAND(mask)
    high = F.shiftright("rest", width).bitwiseAND(mask)

    def build_segment(side: int, segment: Column, remaining_bits: Column) -> Column:
        table_id = F.xxhash64("bucket", F.lit(side))
        return F.struct(
            table_id.alias("table"),
            segment.alias("segment"),
            remaining_bits.alias("rest"),
        )

    def assign_bucket(df: DataFrame, value: Column, is_entry: bool) -> DataFrame:
        bucket = F.xxhash64("table", value).alias("bucket")
        return df.select(
            "fingerprint", bucket, "rest", F.lit(is_entry).alias("is_entry")
        )

    halves = F.inline(F.array(build_segment(0, low, high), build_segment(1, high, low)))
    segments = rows.select("fingerprint", "is_entry", halves)
    entries = assign_bucket(segments.filter("is_entry"), F.col("segment"), True)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]
    neighbour = F.col("segment").bitwiseXOR(F.col("flip"))
    # Matches between entries are symmetric, so only the entry with the greater segment probes.
    hamming_balls = segments.withColumn(
        "flip", F.explode(F.lit(flip_masks).cast("array<long>"))
    ).filter(~F.col("is_entry") | (neighbour < F.col("segment")))
    occupied_buckets = entries.select("bucket").distinct().hint("shuffle_hash")
    probes = adaptive_skew_join(
        assign_bucket(hamming_balls, neighbour, False),
        occupied_buckets,
        ["bucket"],
        "left_semi",
    )
    return entries.unionByName(probes)


def _with_bucket_sizes(members: DataFrame) -> DataFrame:
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return adaptive_skew_join(members, sizes, ["bucket"])


def _verify_candidates(
    members: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            cumulative_comparisons = np.cumsum(
                buckets.value_lengths().to_numpy().astype(np.int64) ** 2
            )
            boundaries = [
                0,
                *np.flatnonzero(np.diff(cumulative_comparisons // _MAX_COMPARISONS))
                + 1,
                len(buckets),
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                yield _find_bucket_edges(buckets[start:stop], max_distance)

    num_salts = F.ceil(F.col("size") / bucket_size)
    probe_salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_salts))
    salts = F.when(F.col("is_entry"), F.sequence(F.lit(0), num_salts - 1)).otherwise(
        probe_salt
    )
    return (
        members.withColumn("share", F.explode(salts))
        .groupBy("bucket", "share")
        .agg(F.collect_list(F.struct("fingerprint", "is_entry")).alias("members"))
        .select("members")
        .mapInArrow(find_edges, "node long, peer long")
    )


def _find_bucket_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare each bucket's entries with its members and link each node to its component's minimum."""
    sizes = buckets.value_lengths().to_numpy()
    fingerprints, is_entry = map(np.asarray, buckets.flatten().flatten())
    bucket_idx, position = sizes_to_element_indices(sizes)
    entry_idx, member_idx = sizes_to_element_indices(sizes[bucket_idx] * is_entry)
    member_idx += entry_idx - position[entry_idx]
    differing_bits = (fingerprints[entry_idx] ^ fingerprints[member_idx]).view(
        np.uint64
    )
    is_close = np.bitwise_count(differing_bits) <= max_distance

    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    src = node_idx[entry_idx[is_close]]
    dst = node_idx[member_idx[is_close]]
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "peer": nodes[root[is_non_root]]}
    )
