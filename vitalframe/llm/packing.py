"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

The planner in ``patterns`` receives only a histogram of chunk lengths. Its plan defines numbered
slots for each length, and each chunk is assigned to a slot by its rank among chunks of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.patterns import Pattern, plan_packing_patterns
from vitalframe.llm.staging import get_shuffle_partitions, stored
from vitalframe.llm.tokenizing import TOKEN_ID_DTYPE, tokenize_text
from vitalframe.operators.skew import ROWS_PER_TASK
from vitalframe.session import create_local_dataframe

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = (
    "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def split_into_chunks(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents into a materialised table of chunks: ``doc_id, piece, start, length, ids``.

    Each document is encoded as its token ids followed by ``eos_id``; a null or empty text yields
    only ``eos_id``. Documents longer than ``capacity`` are split into full chunks and a remainder.
    Every row is treated as a document, including duplicates and rows with a null ``doc_id``. Other
    columns are ignored.
    """
    id_bytes = TOKEN_ID_DTYPE.itemsize
    token_ids = tokenize_text(docs_df.sparkSession, tokenizer_path, eos_id)
    last_chunk_index = ((F.octet_length("ids") - 1) / (capacity * id_bytes)).cast("int")
    start = F.col("piece") * capacity
    chunks_df = (
        docs_df.select("doc_id", token_ids.alias("ids"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_chunk_index)))
        .withColumn(
            "ids", F.substring("ids", start * id_bytes + 1, capacity * id_bytes)
        )
        .select(
            "doc_id",
            "piece",
            start.cast("long").alias("start"),
            (F.octet_length("ids") / id_bytes).cast("long").alias("length"),
            "ids",
        )
    )
    return stored(chunks_df, "pieces")


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``. Chunks within a sequence are contiguous.

    ``chunks_df`` requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are preserved. Chunks that tie on all three get consecutive ranks in arbitrary order.
    """
    spark = chunks_df.sparkSession
    histogram = dict(chunks_df.groupBy("length").agg(F.count("*")).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    placements_df = create_local_dataframe(
        spark,
        list(_iter_placements(plan_packing_patterns(histogram, capacity))),
        _PLACEMENT_SCHEMA,
    )

    # Rank within salted buckets to avoid skew when one length is very common.
    n_buckets = max(
        get_shuffle_partitions(spark),
        max(histogram.values(), default=0) // ROWS_PER_TASK,
    )
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_buckets)).alias("part")
    salted_df = chunks_df.select("length", salt, F.struct("*").alias("row"))
    cumulative_window = Window.partitionBy("length").orderBy("part")
    bucket_offsets_df = (
        salted_df.groupBy("length", "part")
        .count()
        .withColumn("before", F.sum("count").over(cumulative_window) - F.col("count"))
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked_df = (
        salted_df.withColumn("number", F.row_number().over(bucket_window))
        .join(bucket_offsets_df, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("number") - 1)
    )

    # Safe to broadcast: the plan's size depends only on the capacity, at a few rows per length.
    assigned_df = ranked_df.join(F.broadcast(placements_df), "length").filter(
        F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[dict]:
    """Yield one row per (pattern, length), each covering the next range of ranks for that length."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "last_rank": next_rank[length] + repeats * per_sequence - 1,
                "per_sequence": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += repeats * per_sequence
            offset += per_sequence * length
        sequence_id += repeats
