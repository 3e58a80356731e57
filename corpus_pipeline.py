"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet to avoid recomputation. Every stage except the last preserves the
input schema, including extra columns, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.exact_copies import drop_exact_duplicates
from vitalframe.llm.language import LanguageModel, filter_by_language
from vitalframe.llm.packing import split_into_chunks, assign_chunks_to_sequences
from vitalframe.llm.queries import WORD_TOKENIZER, read_documents
from vitalframe.llm.simhash import drop_near_duplicates
from vitalframe.llm.staging import stored
from vitalframe.llm.substrings import remove_repeated_passages
from vitalframe.llm.tokenizing import resolve_tokenizer_path
from vitalframe.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mainly in one known language.

    The model is trained on rows with a ``lang`` label and applied to all rows. If no row is
    labeled, languages cannot be identified, so every document containing a letter is kept.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def keep_first_of_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ``doc_id``.

    Null text is treated as empty. Rows with a null ``doc_id`` are kept.
    """
    return drop_exact_duplicates(docs)


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of SimHash near-duplicates.

    Texts with no words form one cluster. Duplicate rows are kept or dropped together, and rows
    with a null ``doc_id`` are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller ``doc_id``.

    ``n_chars`` is recomputed for modified rows, and documents with every word removed are dropped.
    Rows with nothing removed, including those with a null text or ``doc_id``, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", _pack_other_columns(docs))
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    ).select(*(column.alias(name) for name, column in columns.items()))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Every row is packed; null or empty text yields only the EOS token. Other columns are dropped.
    ``vitalframe.llm.packing.assemble_sequences`` turns the result into one row per sequence.
    """
    chunks_df = split_into_chunks(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return assign_chunks_to_sequences(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_of_exact_copies),
    ("simhash_near_dedup", keep_first_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _pack_other_columns(docs: DataFrame) -> Column:
    quoted_names = [
        "`{}`".format(name.replace("`", "``"))
        for name in docs.columns
        if name != "text"
    ]
    return F.struct(*quoted_names).alias("others")


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
