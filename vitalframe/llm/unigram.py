"""Encoding and decoding with a SentencePiece vocabulary, using the unigram model (Kudo, 2018).

Text is segmented into the pieces that maximise the total log score. Out-of-vocabulary characters
use byte fallback, so the round trip is lossless.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitalframe.llm.double_array import DoubleArrayTrie
from vitalframe.llm.texts import (
    Kernel,
    sizes_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    apply_arrow_kernel,
    expand_struct,
)
from vitalframe.llm.tokenizing import TOKEN_ID_DTYPE, FragmentEncoder

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the lowest score.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})


class UnigramModel:
    """A unigram tokenizer defined by its pieces, their log scores and the byte fallback ids.

    Special tokens (ids with neither a score nor a byte, such as ``<s>``) are never emitted and
    decode to an empty string. As in SentencePiece, a space is prepended so that the first word is
    tokenized like any other. Pieces are matched with real spaces in place of the marker, so a
    literal marker in the input uses byte fallback and is preserved. No Unicode normalisation is
    applied.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ) -> None:
        self.pieces = list(pieces)
        self.scores = dict(scores)
        self.byte_ids = list(byte_ids)
        piece_bytes = {
            id_: pieces[id_].replace(SPACE_MARKER, " ").encode() for id_ in scores
        }
        self._trie = DoubleArrayTrie({text: id_ for id_, text in piece_bytes.items()})
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        for first, second in {
            pair for text in piece_bytes.values() for pair in zip(text, text[1:])
        }:
            self._inseparable[first, second] = True
        piece_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        self._spelling = pa.array(
            [piece_bytes.get(id_, b"") for id_ in range(len(pieces))]
        )

    @classmethod
    def from_file(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model file, which must support byte fallback.

        BPE models store merge ranks instead of log probabilities. These are converted to log
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces to fall back to")
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        scores = {
            id_: processor.get_score(id_)
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            normalizer = sum(1 / (1 - score) for score in scores.values())
            scores = {
                id_: -math.log((1 - score) * normalizer)
                for id_, score in scores.items()
            }
        return cls([processor.id_to_piece(id_) for id_ in ids], scores, byte_ids)

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token ids. Empty text gives ``[]`` and null gives null."""
        return apply_arrow_kernel(
            self._make_encoder, _TOKEN_IDS_TYPE, text.cast("binary")
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. A null array gives null.

        Null and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
        """
        return apply_arrow_kernel(lambda: self._decode, pa.string(), ids)

    def with_round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode ``text`` in a single pass, adding ``ids`` and ``decoded`` columns.

        Only ``text`` is read, so duplicate rows get identical results and nulls in other columns
        have no effect.
        """

        def make_kernel() -> Kernel:
            encode = self._make_encoder()

            def kernel(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], type=_ROUND_TRIP_TYPE
                )

            return kernel

        return expand_struct(
            docs,
            apply_arrow_kernel(
                make_kernel, _ROUND_TRIP_TYPE, F.col("text").cast("binary")
            ),
        )

    def best_path(self, data: bytes) -> list[int]:
        """Return the Viterbi segmentation of UTF-8 text. Ties prefer the longer last piece."""
        best_scores = [0.0] + [-math.inf] * len(data)
        backpointers: list[tuple[int, int | None]] = [(0, None)] * (len(data) + 1)
        char_starts = [
            pos for pos, byte in enumerate(data) if byte & 0xC0 != 0x80 or pos == 0
        ]
        for start, next_start in zip(char_starts, [*char_starts[1:], len(data)]):
            prefix_score = best_scores[start]
            for end, id_ in self._trie.prefixes(data, start):
                if (score := prefix_score + self.scores[id_]) > best_scores[end]:
                    best_scores[end], backpointers[end] = score, (start, id_)
            if (score := prefix_score + self._unknown_score) > best_scores[next_start]:
                best_scores[next_start], backpointers[next_start] = score, (start, None)

        reversed_ids, end = [], len(data)
        while end:
            start, id_ = backpointers[end]
            if id_ is None:
                reversed_ids.extend(
                    self.byte_ids[byte] for byte in reversed(data[start:end])
                )
            else:
                reversed_ids.append(id_)
            end = start
        return reversed_ids[::-1]

    def _make_encoder(self) -> Kernel:
        encoder = FragmentEncoder(self._cuts, self.best_path)

        def encode(texts: pa.Array) -> pa.Array:
            prefixed_texts = pa.array(
                [b" " + text if text else b"" for text in texts.to_pylist()]
            )
            data, byte_offsets = to_bytes_and_offsets(encoder(prefixed_texts))
            token_offsets = (byte_offsets // TOKEN_ID_DTYPE.itemsize).astype(np.int32)
            return pa.ListArray.from_arrays(
                token_offsets, data.view("<i4"), mask=texts.is_null()
            )

        return encode

    def _decode(self, id_arrays: pa.Array) -> pa.Array:
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spelling)))
        data, byte_offsets = to_bytes_and_offsets(self._spelling.take(valid_ids))
        sizes = id_arrays.value_lengths().fill_null(0).to_numpy()
        texts = from_bytes_and_offsets(
            data, byte_offsets[sizes_to_offsets(sizes)]
        ).to_pylist()
        decoded = [text.removeprefix(b" ").decode(errors="replace") for text in texts]
        return pa.array(
            decoded,
            pa.string(),
            mask=id_arrays.is_null().to_numpy(zero_copy_only=False),
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where the input can safely be split.

        If no piece contains a pair of adjacent bytes, every segmentation has a boundary between
        them. Multi-byte characters are never split.
        """
        can_split = np.zeros(len(data), bool)
        can_split[1:] = ~self._inseparable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return can_split
