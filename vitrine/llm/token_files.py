"""Document lengths in flat token files that have no index.

A file is a plain row of token ids of fixed width, each document closed by an end-of-document id.
Files of any size are cut into blocks that tasks scan at once for the separator. A document may
begin in one block and end in a later one, so a running maximum over each file's blocks hands every
block the place of the last separator before it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches
from vitrine.session import work_partitions

#: Bytes scanned at once; a multiple of every token width.
BLOCK_BYTES = 8 << 20


def separators(tokens: np.ndarray, end_of_document: int, start: int) -> tuple[int | None, int | None, list[dict[str, int]]]:
    """Places of the first and last separator in a block that begins at token ``start``, and the documents between."""
    at = np.flatnonzero(tokens == end_of_document) + start
    if not len(at):
        return None, None, []
    return int(at[0]), int(at[-1]), [{"start": s, "n_tokens": n} for s, n in zip((at[:-1] + 1).tolist(), (np.diff(at) - 1).tolist())]


def document_lengths(spark: SparkSession, path: str, end_of_document: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, start, n_tokens, closed`` for every document of the token files under ``path``.

    ``width`` is the bytes of a token (2 or 4, little-endian, unsigned). Two separators in a row enclose
    an empty document. Tokens after a file's last separator are a document that isn't ``closed``. An
    empty file has no documents; a size that is no multiple of ``width`` is an error. The path's store must
    be one that pyarrow can open on the executors (shared folders, HDFS, S3, GCS).
    """
    if width not in (2, 4) or block_bytes % width:
        raise ValueError("tokens have 2 or 4 bytes, blocks a whole number of tokens")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    if files.filter(F.col("length") % width != 0).limit(1).count():
        raise ValueError(f"a file's size is no multiple of {width} bytes")
    blocks = files.filter("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes).cast("long"))).alias("block"))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for r in batch.to_pylist():
            store, name = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", r["path"]))
            with store.open_input_file(name) as f:
                data = f.read_at(min(block_bytes, r["length"] - r["block"] * block_bytes), r["block"] * block_bytes)
            found.append(separators(np.frombuffer(data, f"<u{width}"), end_of_document, r["block"] * block_bytes // width))
        inner = pa.list_(pa.struct([("start", pa.int64()), ("n_tokens", pa.int64())]))
        return pa.record_batch([batch.column("path"), batch.column("length"), batch.column("block"), pa.array([x[0] for x in found], pa.int64()),
                                pa.array([x[1] for x in found], pa.int64()), pa.array([x[2] for x in found], inner)],
                               ["path", "length", "block", "first", "last", "inner"])

    scanned = map_batches(blocks.repartition(work_partitions(spark), "path", "block"), scan,
                          "path string, length long, block long, first long, last long, inner array<struct<start:long,n_tokens:long>>")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    joined = scanned.withColumn("before", F.coalesce(F.max("last").over(earlier), F.lit(-1)))
    stitched = F.when(F.col("first").isNotNull(), F.concat(F.array(F.struct(
        (F.col("before") + 1).alias("start"), (F.col("first") - F.col("before") - 1).alias("n_tokens"), F.lit(True).alias("closed"))),
        F.transform("inner", lambda d: F.struct(d.start.alias("start"), d.n_tokens.alias("n_tokens"), F.lit(True).alias("closed")))))
    end, last = F.floor(F.col("length") / width), F.coalesce("last", "before")
    rest = F.when((F.col("block") == F.floor((F.col("length") - 1) / block_bytes)) & (last < end - 1), F.array(F.struct(
        (last + 1).alias("start"), (end - last - 1).alias("n_tokens"), F.lit(False).alias("closed"))))
    none = F.array().cast("array<struct<start:long,n_tokens:long,closed:boolean>>")
    documents = joined.select("path", F.explode(F.concat(F.coalesce(stitched, none), F.coalesce(rest, none))).alias("d"))
    return documents.select(F.element_at(F.split("path", "/"), -1).alias("file"), "d.start", "d.n_tokens", "d.closed")
