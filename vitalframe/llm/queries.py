"""Queries that run each operator on a data directory's ``documents`` and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.exact_copies import find_exact_duplicate_groups
from vitalframe.llm.language import LanguageModel, identify_languages
from vitalframe.llm.licenses import scan_licenses
from vitalframe.llm.line_rules import apply_quality_rules
from vitalframe.llm.packing import split_into_chunks, assign_chunks_to_sequences
from vitalframe.llm.quality import fit_quality_model, score_quality
from vitalframe.llm.simhash import cluster_near_duplicates
from vitalframe.llm.substrings import remove_repeated_passages
from vitalframe.llm.texts import collapse_whitespace, text_or_empty
from vitalframe.llm.token_store import read_token_store, write_token_store
from vitalframe.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from vitalframe.llm.unigram import UnigramModel
from vitalframe.sources.files import Folder
from vitalframe.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY = 0.3

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for one split per core."""
    path = f"{data_dir}/documents.parquet"
    docs_df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs_df.repartition(n_cores)
        if Folder(spark, path).size() < n_cores * _MIN_SPLIT_BYTES
        else docs_df
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to seekable token files and return each one's offset, length and checksum."""
    path = new_scratch_path(spark, "token-store")
    write_token_store(
        read_documents(spark, data_dir), path, resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = UnigramModel.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return model.with_round_trip(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trips"),
    )


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    chunks_df = split_into_chunks(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    docs_df = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = LanguageModel.fit(docs_df.filter(~F.col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("shares").alias("n_languages"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_kept_words",
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of what remains."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    normalised_text = F.trim(collapse_whitespace(text_or_empty()))
    return remove_repeated_passages(docs_df).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a fifth of the labels held out from training."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    train_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out
    )
    return score_quality(docs_df, fit_quality_model(docs_df, train_labels_df)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or contains."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
