"""Read and write token id files in the Zstandard seekable format.

A file is a sequence of independent Zstandard frames followed by a seek table with each frame's
sizes and checksum. The frames contain the concatenated token ids of all documents, so ``zstd -d``
produces a flat integer array. A skippable frame before the seek table holds the index of document
ids and lengths.
"""

from __future__ import annotations

import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from vitalframe.llm.texts import sizes_to_offsets

FRAME_TOKENS = 32_768

# Magic numbers and layouts of the seekable format. The document index has its own skippable frame.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to a stream, buffering one frame of token ids and the document index."""

    def __init__(
        self, sink: BinaryIO, id_bytes: int, frame_tokens: int = FRAME_TOKENS
    ) -> None:
        self.doc_ids = array("q")
        self.n_tokens = 0
        self._lengths = array("q")
        self._sink = sink
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        if token_ids.max(initial=0) > np.iinfo(self._id_type).max:
            raise ValueError(
                f"document {doc_id} has ids beyond {self._id_type.itemsize} bytes"
            )
        self.doc_ids.append(doc_id)
        self._lengths.append(len(token_ids))
        self.n_tokens += len(token_ids)
        self._pending += token_ids.astype(self._id_type).tobytes()
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> None:
        """Flush the last frame, then write the document index and the seek table."""
        if self._pending:
            self._write_frame()
        index = np.concatenate([[self._id_type.itemsize], self.doc_ids, self._lengths])
        index_frame = _pack_skippable_frame(
            _INDEX_MAGIC, self._compressor.compress(index.astype("<i8").tobytes())
        )
        self._append(index_frame, b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        self._sink.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _write_frame(self) -> None:
        uncompressed = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        self._append(self._compressor.compress(uncompressed), uncompressed)

    def _append(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Random-access reader that fetches and verifies only the frames containing a given document."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._seek_table()
        self._frame_starts = sizes_to_offsets(self._entries["compressed"])
        self._plain_starts = sizes_to_offsets(self._entries["plain"])
        self._latest: tuple[int, bytes] = (-1, b"")
        compressed_index = self._fetch(len(self._entries) - 1)[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        index = np.frombuffer(self._decompress(compressed_index), "<i8")
        self._id_type = np.dtype(f"<u{index[0]}")
        self.doc_ids, lengths = index[1:].reshape(2, -1)
        self.starts = sizes_to_offsets(lengths)

    def ids(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at position ``doc_index`` in ``doc_ids``."""
        offset, end = self.starts[doc_index : doc_index + 2] * self._id_type.itemsize
        frame_index = int(self._plain_starts.searchsorted(offset, "right")) - 1
        parts = []
        while offset < end:
            frame_start = self._plain_starts[frame_index]
            parts.append(
                self._plain(frame_index)[offset - frame_start : end - frame_start]
            )
            offset += len(parts[-1])
            frame_index += 1
        return np.frombuffer(b"".join(parts), self._id_type)

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._source.seek(0, 2) - _FOOTER_BYTES
        if footer_offset >= 0:
            n_frames, flags, magic = struct.unpack(
                _FOOTER_FORMAT, self._read(footer_offset, _FOOTER_BYTES)
            )
            table_size = n_frames * _SEEK_ENTRY_DTYPE.itemsize
            if (flags, magic) == (
                _CHECKSUM_FLAG,
                _FOOTER_MAGIC,
            ) and 0 < table_size <= footer_offset:
                return np.frombuffer(
                    self._read(footer_offset - table_size, table_size),
                    _SEEK_ENTRY_DTYPE,
                )
        raise CorruptFileError("the file does not end with a seek table")

    def _plain(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            uncompressed = self._decompress(self._fetch(frame_index))
            entry = self._entries[frame_index]
            if (len(uncompressed), _checksum(uncompressed)) != (
                entry["plain"],
                entry["checksum"],
            ):
                raise CorruptFileError(
                    f"frame {frame_index} does not match the seek table"
                )
            self._latest = (frame_index, uncompressed)
        return self._latest[1]

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error

    def _fetch(self, frame_index: int) -> bytes:
        return self._read(
            int(self._frame_starts[frame_index]),
            int(self._entries["compressed"][frame_index]),
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
