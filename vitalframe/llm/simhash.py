"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalframe.llm.hamming import find_spanning_edges
from vitalframe.llm.staging import with_hash_join_hint, stored, workspace
from vitalframe.llm.texts import apply_arrow_kernel, text_or_empty
from vitalframe.operators.components import find_connected_components
from vitalframe.operators.skew import adaptive_skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of ``text``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lower-cased first. A text with fewer than ``shingle_size`` words forms a single shingle, and a
    text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hash_bytes[start : start + _SHINGLE_BATCH_SIZE].ravel()
        ).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)), "little", signed=True
    )


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint zero and
    are clustered like any other. Duplicate rows get the same result. Rows with a null ``doc_id``
    add no edges and get a null ``component_id``. Other columns are ignored.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_size) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint = apply_arrow_kernel(
        lambda: fingerprint_batch, pa.int64(), text_or_empty().cast("binary")
    )
    fingerprints_df = docs_df.select(
        F.col("doc_id").cast("long"), fingerprint.alias("fingerprint")
    )
    fingerprints_df = stored(fingerprints_df, "simhashes")
    with workspace(docs_df.sparkSession) as stage:
        # Deduplicate fingerprints before the neighbour search, then join the documents back.
        vertices_df = stage(
            fingerprints_df.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_id"))
        )
        roots_df = find_connected_components(
            find_spanning_edges(vertices_df, max_distance, stage)
        )
        with_roots_df = vertices_df.join(
            roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        component_ids_df = with_roots_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        clusters_df = stored(
            adaptive_skew_join(with_roots_df, component_ids_df, ["root"]),
            "simhash-groups",
        )
    component_id = F.when(F.isnotnull("doc_id"), F.col("component_id")).alias(
        "component_id"
    )
    return adaptive_skew_join(
        fingerprints_df, clusters_df, ["fingerprint"], "left"
    ).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return, unchanged, the rows with each cluster's smallest ``doc_id`` or a null ``doc_id``."""
    clusters_df = cluster_near_duplicates(docs_df, shingle_size, max_distance)
    duplicates_df = clusters_df.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicates_df = with_hash_join_hint(stored(duplicates_df, "near-copies"))
    return docs_df.join(
        duplicates_df, docs_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )
