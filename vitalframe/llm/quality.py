"""Document quality scoring with the convolutional network in ``byte_network``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.byte_network import ByteNetwork
from vitalframe.llm.texts import apply_arrow_kernel, text_or_empty
from vitalframe.session import create_local_dataframe

SAMPLE_DOCUMENTS = 8_000
SAMPLE_BYTES = 32 << 20
TRAINING_STEPS = 800


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> ByteNetwork:
    """Train a classifier for ``labels_df.quality`` (1 = good, 0 = bad), joining on ``doc_id``.

    Training uses a hash-based sample of untruncated texts, capped at ``sample_documents`` and
    ``sample_bytes``. Other label values and rows with a null ``doc_id`` are ignored, and duplicate
    rows count once. If either class is missing, every text gets the same score. Otherwise the
    network is also trained to classify texts made of a few repeated words as bad.
    """
    sample_key = F.xxhash64("doc_id", "text").alias("draw")
    valid_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    candidates_df = (
        docs_df.select(
            "doc_id", sample_key, F.octet_length(text_or_empty()).alias("size")
        )
        .distinct()
        .join(valid_labels_df, "doc_id")
        .orderBy("draw", "quality")
        .limit(sample_documents)
    )
    sampled_rows, remaining_bytes = [], sample_bytes
    for row in candidates_df.collect():
        if row.size <= remaining_bytes:
            sampled_rows.append({"draw": row.draw, "quality": row.quality})
            remaining_bytes -= row.size
    sample = (
        docs_df.select(sample_key, text_or_empty().cast("binary").alias("text"))
        .join(
            F.broadcast(
                create_local_dataframe(
                    docs_df.sparkSession, sampled_rows, "draw long, quality int"
                )
            ),
            "draw",
        )
        .distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("quality", "ascending")])
    )
    return ByteNetwork.fit(
        sample["text"].to_pylist(), sample["quality"].to_pylist(), steps
    )


def score_quality(docs_df: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``score``, the predicted probability that the text is high quality.

    Texts are never truncated, and a null text is scored as an empty string. Only ``text`` is read,
    so duplicate rows get the same score and nulls in other columns have no effect.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts.to_pylist()), pa.float64())

    score = apply_arrow_kernel(
        lambda: score_batch, pa.float64(), text_or_empty().cast("binary")
    )
    return docs_df.withColumn("score", score)
