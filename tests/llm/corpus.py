"""Helpers for building small test corpora. All texts, including abusive content and PII, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "labels": {"doc_id": _LONG, "quality": _INT, "toxic": _INT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float64()), "label": _INT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu wa".split(),
    "bb": "sch ung keit ber ein ach ver lich ß ö".split(),
    "cc": "eau oi que ment é ier aux elle ç on".split(),
    "dd": "да не то ко ли мы ра ст ов ин".split(),
}


def words(count: int, seed: object, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object, language: str = "aa") -> str:
    return " ".join(words(count, seed, language))


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from row tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def frame(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, "documents", enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect a column as a list, sorted by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[name].to_pylist()


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(
    data_dir: Path, extra_columns: Iterable[str] = (), **tables: list[tuple]
) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = table(name, tables.get(name, []))
        for extra in extra_columns:
            rows = (
                rows
                if extra in rows.column_names
                else rows.append_column(extra, pa.repeat("extra", len(rows)))
            )
        pq.write_table(rows, data_dir / f"{name}.parquet")
    return str(data_dir)
