"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_tuples
from vitalframe.catalog import load_reference_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "  leading and   trailing \n",
    "ends in two spaces  ",
    "It's 3.14, isn't it?!\r\nDon't\n\n  stop",
    "no break   thin  　 \x1c \x85 spaces here",
    "İSTANBUL ΟΔΟΣ Straße é ́mark ≠",
    "中文没有空格 🙂🙂 \U0001d400 nul\x00byte",
    "a <|endoftext|> b<|endoftext|>c <s> ▁marker",
    "12345 --- ***",
]
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ki mo ru ne sa hi to ka".split(),
    "bb": "sch ung ber lich ö ge ver heit".split(),
    "cc": "жи ло ва ни ко сть пре да".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows of ``doc_id, text`` and optionally ``lang, source``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    records_with_length = [row | {"n_chars": len(row["text"] or "")} for row in records]
    return pa.Table.from_pylist(records_with_length, DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' columns, plus one that needs quoting."""
    default_names = [
        "row",
        "count",
        "rank",
        "spans",
        "others",
        "text_hash",
        "key_hash",
        "odd.name",
    ]
    return docs.withColumns(
        dict.fromkeys([*default_names, *extra_names], F.lit("mine"))
    )


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def stored_rows(data_dir: str, table: str = "documents") -> dict[int, dict]:
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return {row["doc_id"]: row for row in rows}


def assert_matches_document_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(load_reference_sql(query_name)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_tuples(expected))
