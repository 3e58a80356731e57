"""Tokenize texts into a binary column of little-endian unsigned 32-bit token ids."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalframe.llm.texts import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    apply_arrow_kernel,
    text_or_empty,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_FRAGMENTS = 600_000

# Bytes that never start a whitespace character in UTF-8.
_VISIBLE_BYTES = sorted(set(range(0x21, 256)) - {0xC2, 0xE1, 0xE2, 0xE3})
# End of the Latin, Greek and Cyrillic blocks. Normalization never combines two of their letters.
_ALPHABET_CODEPOINT_LIMIT = 0x530
# Covers every kind of boundary that ``_make_word_boundary_finder`` splits on.
_PROBE_TEXT = "It's 12 o'clock.  Don't wait,\n\n go!\tÉté (a-b) c_d; x \n y.\nNew York... of the 中文 end "


class FragmentEncoder:
    """Split texts at boundaries that no token can span and encode each distinct fragment once.

    ``find_boundaries`` returns a mask of the bytes before which a text may be split. ``encode``
    returns the token ids of a fragment. Words repeat so often that only about a tenth of the
    fragments need encoding.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[bytes], Sequence[int]],
    ) -> None:
        self._cuts = find_boundaries
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.append(self._cuts(data), True)
        # Ignore a boundary before a text's last byte, as it may depend on the start of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        fragments = from_bytes_and_offsets(data, offsets).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = self._look_up(distinct).take(fragments.indices)
        ids, id_offsets = to_bytes_and_offsets(encoded)
        return from_bytes_and_offsets(
            ids, id_offsets[np.searchsorted(offsets, text_offsets)]
        )

    def _look_up(self, fragments: list[bytes]) -> pa.Array:
        if len(self._known) > MAX_CACHED_FRAGMENTS:
            # Evict the newest entries, because common fragments tend to be cached first.
            for _ in range(len(self._known) - MAX_CACHED_FRAGMENTS * 3 // 4):
                self._known.popitem()
        encoded = list(map(self._known.get, fragments))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            ids = array("I", self._encode(fragments[index]))
            encoded[index] = self._known[fragments[index]] = ids.tobytes()
        return pa.array(encoded, pa.binary())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def get_max_token_id(tokenizer_path: str) -> int:
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


def tokenize_text(spark: SparkSession, tokenizer_path: str, end_id: int = 0) -> Column:
    """Tokenize the ``text`` column with a Hugging Face tokenizer file and append ``end_id``.

    No other special tokens are added. Null or empty text produces only ``end_id``.
    """
    ids = apply_arrow_kernel(
        broadcast_encoder(spark, tokenizer_path), pa.binary(), text_or_empty()
    )
    return F.concat(ids, F.lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes()))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], FragmentEncoder]:
    """Broadcast the tokenizer and return an encoder getter, so tasks need no copy of the file."""
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> FragmentEncoder:
        # Python workers retain broadcast values, so the encoder and its cache are reused across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _build_encoder(broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


def _build_encoder(tokenizer_json: str) -> FragmentEncoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    char_map = _spelling(tokenizer)
    model_tokenize = tokenizer.model.tokenize
    letters = "".join(chr(code) for code in char_map if code != 0x20)
    is_word = re.compile(f" ?[a{letters}]+").fullmatch

    def encode_with_pipeline(fragment: bytes) -> list[int]:
        return tokenizer.encode(
            fragment.decode(errors="replace"), add_special_tokens=False
        ).ids

    def encode_with_fast_path(fragment: bytes) -> list[int]:
        """Skip normalization and pre-tokenization for plain words; they cost 3x the merge step."""
        if is_word(text := fragment.decode(errors="replace")):
            return [token.id for token in model_tokenize(text.translate(char_map))]
        return encode_with_pipeline(fragment)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    word_encoder = FragmentEncoder(
        _make_word_boundary_finder("".join(added_tokens)), encode_with_fast_path
    )
    text_encoder = FragmentEncoder(
        lambda data: np.zeros(len(data), bool), encode_with_pipeline
    )
    # Fall back to whole texts for tokenizers that mark the start of a text or merge across words.
    probe = pa.array([_PROBE_TEXT])
    has_added_words = any(" " in token or is_word(token) for token in added_tokens)
    return (
        text_encoder
        if has_added_words or word_encoder(probe) != text_encoder(probe)
        else word_encoder
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter and the leading space to its form after normalization and pre-tokenization."""

    def preprocess_word(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        pre_tokenizer = tokenizer.pre_tokenizer
        words = [] if pre_tokenizer is None else pre_tokenizer.pre_tokenize_str(text)
        return words[0][0] if len(words) == 1 else ""

    letters = (code for code in range(_ALPHABET_CODEPOINT_LIMIT) if chr(code).isalpha())
    letter_map = {
        code: word[1:-1]
        for code in letters
        if (word := preprocess_word(f"a{chr(code)}a"))
    }
    return letter_map | {0x20: preprocess_word(" a")[:-1]}


def _make_word_boundary_finder(
    protected_chars: str,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that marks the byte positions where a text can be split.

    Boundaries fall before a word's leading space, between a letter and punctuation, and after a
    single line break.
    """
    punctuation = bytes(
        ord(char) for char in string.punctuation + "\n" if char not in protected_chars
    )
    byte_classes = (string.ascii_letters.encode(), punctuation, _VISIBLE_BYTES)
    tables = [bytes(byte in members for byte in range(256)) for members in byte_classes]

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        is_boundary = np.zeros(len(data), bool)
        is_letter, is_punct, is_visible = (
            np.frombuffer(text.translate(t), bool) for t in tables
        )
        is_boundary[:-1] = (data[:-1] == 0x20) & is_visible[1:]
        is_boundary[1:] |= is_letter[:-1] & is_punct[1:]
        is_boundary[2:] |= (
            is_visible[:-2] & (data[:-2] < 0x80) & (data[1:-1] == 0x0A) & is_visible[2:]
        )
        return is_boundary

    return find_boundaries
