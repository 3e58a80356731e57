"""Store a tokenized corpus as a directory of seekable files, sorted by ascending ``doc_id``.

Each task attempt writes uniquely named files, and a Parquet manifest lists only those from
successful attempts. Task retries are therefore safe, and readers never see orphaned files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.llm.seekable import FRAME_TOKENS, TokenFileReader, TokenFileWriter
from vitalframe.llm.staging import get_shuffle_partitions
from vitalframe.llm.texts import SLICE_BYTES, iter_text_slices, text_or_empty
from vitalframe.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    get_max_token_id,
    broadcast_encoder,
)
from vitalframe.sources.files import Folder

MAX_TOKENS_PER_FILE = 1 << 29
MAX_DOCUMENTS_PER_FILE = 1 << 21

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    frame_tokens: int = FRAME_TOKENS,
    file_tokens: int = MAX_TOKENS_PER_FILE,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids to a new store at ``path``.

    Token ids take two bytes each if the vocabulary fits, otherwise four. A file is closed once it
    reaches ``file_tokens`` tokens. Null or empty text is stored as just ``end_id``. Rows that share
    a ``doc_id`` are all stored, ordered by text. Rows with a null ``doc_id`` cannot be looked up
    and are dropped. Other columns are ignored. ``path`` must be writable by PyArrow.
    """
    spark = docs.sparkSession
    store_uri = Folder(spark, path).uri()
    id_bytes = 2 if max(get_max_token_id(tokenizer_path), end_id) < 1 << 16 else 4
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice], get_encoder()(batch["text"][row_slice])
                ):
                    yield doc_id.as_py(), np.append(
                        np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE), end_id
                    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(store_uri)
        fs.create_dir(root)
        documents = encode_documents(batches)
        for file_index, first_doc in enumerate(documents):
            name = f"{file_index:05d}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(f"{root}/{name}", compression=None) as sink:
                writer = TokenFileWriter(sink, id_bytes, frame_tokens)
                for doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, ids)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) == MAX_DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield _build_manifest_entry(name, writer)

    # Sort before tokenizing, because range partitioning reads its input a second time to sample
    # the partition boundaries.
    (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{path}/manifest")
    )


def read_token_store(
    spark: SparkSession, path: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id, start, ids`` for all documents, or only those whose id is in ``wanted``.

    ``start`` is the document's token offset within the store. ``ids`` holds little-endian unsigned
    32-bit integers. Only frames containing a requested document are fetched, and a corrupt frame
    fails the job. Requested ids that are null or missing from the store produce no rows.
    """
    store_uri = Folder(spark, path).uri()
    # The manifest has one row per file, on the order of 100,000 rows for 100 TB.
    preceding_files = Window.orderBy("first_doc_id", "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
        )
    )
    if wanted is not None:
        manifest = _match_files_to_doc_ids(manifest, wanted)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(store_uri)
        for entry in chain.from_iterable(batch.to_struct_array() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                reader = TokenFileReader(source)
                doc_indices = np.arange(len(reader.doc_ids))
                if "wanted" in entry:
                    doc_indices = doc_indices[
                        np.isin(reader.doc_ids, entry["wanted"].values)
                    ]
                yield from _read_document_batches(
                    reader, doc_indices, entry["start"].as_py()
                )

    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _build_manifest_entry(name: str, writer: TokenFileWriter) -> pa.RecordBatch:
    entry = {
        "file": name,
        "first_doc_id": writer.doc_ids[0],
        "last_doc_id": writer.doc_ids[-1],
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
    }
    return pa.RecordBatch.from_pylist([entry])


def _match_files_to_doc_ids(manifest: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the files whose ``doc_id`` range contains requested ids, with a list of those ids.

    To turn this range join into an equi-join, each file is assigned to the one or two aligned id
    blocks that cover its range, and each requested id is joined on its block at every block size
    in use.
    """
    id_range = F.col("last_doc_id").cast("double") - F.col("first_doc_id").cast(
        "double"
    )
    # Casting large ids to double introduces an error of up to 2048, so no block is smaller than that.
    with_shift = manifest.withColumn(
        "shift", F.least(F.ceil(F.log2(id_range + 4096)), F.lit(63))
    )
    shifts = [row.shift for row in with_shift.select("shift").distinct().collect()]
    file_blocks = F.expr(
        "sequence(shiftright(first_doc_id, shift), shiftright(last_doc_id, shift))"
    )
    return (
        wanted.select(F.col("doc_id").cast("long"))
        .distinct()
        .withColumn("shift", F.explode(F.lit(shifts).cast("array<long>")))
        .withColumn("block", F.expr("shiftright(doc_id, shift)"))
        .join(
            with_shift.withColumn("block", F.explode(file_blocks)), ["shift", "block"]
        )
        .filter(F.col("doc_id").between(F.col("first_doc_id"), F.col("last_doc_id")))
        .groupBy("file", "start")
        .agg(F.collect_list("doc_id").alias("wanted"))
    )


def _read_document_batches(
    reader: TokenFileReader, doc_indices: np.ndarray, start: int
) -> Iterator[pa.RecordBatch]:
    batch_numbers = (
        np.cumsum(np.diff(reader.starts)[doc_indices])
        * TOKEN_ID_DTYPE.itemsize
        // SLICE_BYTES
    )
    for batch_indices in np.split(
        doc_indices, np.flatnonzero(np.diff(batch_numbers)) + 1
    ):
        ids = [
            reader.ids(index).astype(TOKEN_ID_DTYPE).tobytes()
            for index in batch_indices
        ]
        columns = [
            reader.doc_ids[batch_indices],
            start + reader.starts[batch_indices],
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
