"""Texts as Arrow batches: helpers shared by the operators that scan whole texts in Python tasks.

Texts travel as UTF-8 bytes. ``bytes.split()`` cuts at exactly the ASCII white space (space and
``\\t`` to ``\\r``) and ``bytes.lower()`` changes exactly A-Z, so no text is ever decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.session import run_dir, ship_package

#: A word: a run of characters other than ASCII white space (Java regular expression).
WORD = r"[^\x20\x09-\x0D]+"
#: Rows, and bytes of text, that a Python task works on at once; a longer text is a portion of its own.
PORTION_ROWS, PORTION_BYTES = 2_000, 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``stage(docs, …)`` return all columns of ``docs`` whatever their names: those that begin with an
    underscore, as the stage's own columns do, bear another name while it works."""
    @wraps(stage)
    def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
        inner = {c: f"kept{c}" if c.startswith(("_", "kept")) else c for c in docs.columns}
        outer = {new: c for c, new in inner.items()}
        done = stage(docs.toDF(*inner.values()), *args, **options)
        return done.toDF(*(outer.get(c, c) for c in done.columns))

    return run


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id`` and ``_text``, which name a row by its id and its text even where ids are null
    or repeated; both are never null."""
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_text": F.xxhash64("text")})


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back: a cut in the lineage that survives
    the loss of any executor.

    Parquet holds at least 100 rows in memory before it writes them, and reads thousands at once. For tables with
    rows of megabytes, ``rows_at_once`` sets how many are held.
    """
    path = run_dir(df.sparkSession, name)
    (df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pa.RecordBatch], portion_bytes: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in pieces small enough to hold all words of their texts as separate objects."""
    for batch in batches:
        size = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                size += pc.fill_null(pc.binary_length(column), 0).to_numpy()
        start = 0
        while start < batch.num_rows:
            rows = int(np.searchsorted(np.cumsum(size[start : start + PORTION_ROWS]), portion_bytes, "right"))
            yield batch.slice(start, max(1, rows))
            start += max(1, rows)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """Apply ``fn`` to all rows of ``df`` as small Arrow batches inside Spark tasks."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(fn, portions(batches, portion_bytes))

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8 bytes; a null text has no words, like an empty one."""
    column = batch.column(name)
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_codes(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """A code for each word, and the distinct words in the order of their codes."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()
