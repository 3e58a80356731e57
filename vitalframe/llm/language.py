"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the byte n-grams of its words, counted over all
labelled texts. ``mixture`` infers a document's languages and their proportions from the likelihoods
of its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.mixture import infer_mixture
from vitalframe.llm.texts import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    apply_arrow_kernel,
    sizes_to_element_indices,
    iter_text_slices,
    text_or_empty,
    expand_struct,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_NGRAM_LENGTH = 5
BUCKET_BITS = 17
# Together with BUCKET_BITS, this caps the model size at 128 MB.
MAX_LANGUAGES = 256

_SMOOTHING = 0.05
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "shares": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A hashed n-gram model. ``log_probabilities`` has shape (languages, n-gram buckets)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Count the n-grams of every ``text`` that has a ``lang``; a repeated row counts again."""
        labelled = docs.select("lang", _valid_utf8_text().alias("text")).dropna()
        ngram_counts = (
            labelled.mapInArrow(_count_ngrams, "lang string, bucket long, count long")
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .groupBy("lang")
            .agg(F.collect_list(F.struct("bucket", "count")).alias("ngrams"))
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(ngram_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        counts = np.zeros((len(ngram_counts), 1 << BUCKET_BITS))
        for row, ngrams in zip(counts, ngram_counts["ngrams"]):
            buckets, row_counts = ngrams.values.flatten()
            row[buckets] = row_counts
        totals = counts.sum(axis=1, keepdims=True)
        # Smooth towards the mean distribution to avoid bias against low-resource languages.
        frequencies = counts / totals
        mean_frequencies = (frequencies.sum(axis=0) + 1 / (1 << BUCKET_BITS)) / (
            len(frequencies) + 1
        )
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * mean_frequencies
        priors = totals.ravel() / totals.sum()
        return cls(
            ngram_counts["lang"].to_pylist(),
            np.log(priors),
            np.log(smoothed, dtype=np.float32),
        )

    def guess(self) -> Column:
        """Predict a struct of ``lang_pred``, ``score`` and ``shares`` from the ``text`` column only."""
        return apply_arrow_kernel(
            lambda: self._guess_all, _PREDICTION_TYPE, _valid_utf8_text()
        )

    def _guess_all(self, texts: pa.Array) -> pa.Array:
        vocabulary, word_ids, text_idx = _words(texts)
        ngram_word_ids, buckets = _hash_ngrams(vocabulary)
        log_likelihoods = np.zeros((len(vocabulary), len(self.languages)), np.float32)
        for column, log_probs in zip(log_likelihoods.T, self.log_probabilities):
            # The n-grams of each length cover the whole word, so average over the lengths.
            column[:] = (
                np.bincount(ngram_word_ids, log_probs[buckets], len(vocabulary))
                / MAX_NGRAM_LENGTH
            )
        word_ids_by_text = np.split(
            word_ids, np.searchsorted(text_idx, np.arange(1, len(texts)))
        )
        return pa.array(
            [self._guess_one(log_likelihoods[ids]) for ids in word_ids_by_text],
            _PREDICTION_TYPE,
        )

    def _guess_one(self, log_likelihoods: np.ndarray) -> tuple:
        if not log_likelihoods.size:
            return UNDETERMINED, 0.0, []
        shares, score = infer_mixture(log_likelihoods, self.log_priors)
        shares_by_lang = {
            self.languages[lang_idx]: shares[lang_idx] for lang_idx in sorted(shares)
        }
        return (
            max(shares_by_lang, key=shares_by_lang.get),
            score,
            list(shares_by_lang.items()),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the primary language ``lang_pred``, its ``score``, and the detected languages' ``shares``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Each prediction depends only on the row's full
    text, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    return expand_struct(docs, model.guess())


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows scoring at least ``min_score`` in ``languages`` (default: any)."""
    allowed_languages = list(model.languages if languages is None else languages)
    return (
        docs.select(F.struct("*").alias("row"), model.guess().alias("guess"))
        .filter(
            F.col("guess.lang_pred").isin(allowed_languages)
            & (F.col("guess.score") >= min_score)
        )
        .select("row.*")
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_text_slices(texts):
                vocabulary, word_ids, _ = _words(texts[row_slice])
                ngram_word_ids, buckets = _hash_ngrams(vocabulary)
                word_counts = np.bincount(word_ids, minlength=len(vocabulary))
                totals[lang.as_py()] += np.bincount(
                    buckets, word_counts[ngram_word_ids], 1 << BUCKET_BITS
                )
            if len(totals) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        lang_column = pa.repeat(lang, len(nonzero_buckets))
        nonzero_counts = counts[nonzero_buckets].astype(np.int64)
        yield pa.record_batch(
            {"lang": lang_column, "bucket": nonzero_buckets, "count": nonzero_counts}
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into lower-cased runs of letters.

    Returns a vocabulary, and the vocabulary index and text index of each word, in order.
    """
    # Dictionary-encode the tokens so the expensive Unicode operations run once per distinct token.
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\p{L}\p{M}]+"
    )
    is_word = pc.match_substring_regex(letter_runs.flatten(), r"\p{L}")
    words_per_token = np.bincount(
        pc.list_parent_indices(letter_runs).filter(is_word), minlength=len(letter_runs)
    )
    token_ids = tokens.indices.to_numpy()
    token_idx, position = sizes_to_element_indices(words_per_token[token_ids])
    word_ids = sizes_to_offsets(words_per_token)[token_ids[token_idx]] + position
    return (
        letter_runs.flatten().filter(is_word),
        word_ids,
        pc.list_parent_indices(token_lists).to_numpy()[token_idx],
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and hash bucket. Words are padded with a space on each side."""
    padded = pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    data, offsets = to_bytes_and_offsets(padded)
    word_ids, _ = sizes_to_element_indices(np.diff(offsets))
    hashes = np.zeros(len(data), np.uint32)
    ngram_word_ids, buckets = [], []
    for shift in range(min(MAX_NGRAM_LENGTH, len(data) + 1)):
        count = len(data) - shift
        hashes = (hashes[:count] + data[shift:]) * np.uint32(0x9E3779B1)
        is_within_word = word_ids[:count] == word_ids[shift:]
        ngram_word_ids.append(word_ids[:count][is_within_word])
        buckets.append(hashes[is_within_word] >> (32 - BUCKET_BITS))
    return np.concatenate(ngram_word_ids), np.concatenate(buckets).astype(np.intp)
