"""Top-k per key and sort keys with an explicit NULL order.

Top-1 and top-k use ``row_number`` with a ``<= k`` filter: Spark plans it as a partial
``WindowGroupLimit`` before the shuffle, so a hot key ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir, work_partitions


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each ``keys`` group in ``order``; optionally number them."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group in ``order``."""
    return top_k(df, keys, order, 1)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each ``keys`` group from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))


def page_of(df: DataFrame, order: Sequence[Column], offset: int, limit: int, name: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of ``df`` in ``order``, numbered globally from 1.

    Planned as a bounded top-k (``TakeOrderedAndProject``); only the page itself is numbered.
    """
    page = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    return page.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, as_type: str = "int") -> DataFrame:
    """Number the rows of each ``keys`` group from 1 by the (unique, ascending) ``order`` columns.

    A range-partitioned sort spreads even a hot group over many tasks: the sorted rows are tagged with
    their partition and in-partition sequence, frozen with a reliable ``checkpoint`` (so the numbering
    cannot change on recomputation), and each row's number is its partition's offset within the group
    plus its place inside the partition. Only the small table of per-partition counts is ever
    combined across tasks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = work_partitions(spark)
    cols = [*keys, *order]
    tagged = (
        df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_pid", *keys).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    same = tagged["_pid"] == offsets["_pid"]
    for key in keys:
        same = same & tagged[key].eqNullSafe(offsets[key])
    numbered = tagged.join(offsets, same).select(tagged["*"], offsets["_first"], offsets["_offset"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast(as_type)).drop(
        "_pid", "_seq", "_first", "_offset"
    )
