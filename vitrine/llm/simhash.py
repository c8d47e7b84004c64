"""Near-duplicate documents by SimHash fingerprints, found through deletion variants.

Two fingerprints that differ in at most ``max_bits`` bits are cut into ``max_bits // 2 + 1``
segments, too few for every segment to differ in two bits: one segment differs in at most one. Each
distinct fingerprint is therefore indexed under every segment with one bit left out. Fingerprints
that share such a variant are compared bit by bit, and only the links that join what was still
apart leave the task, so a group of many near copies gives as many links as members, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.text import keeps_columns, keyed, map_batches, read_table, stored, texts
from vitrine.session import ship_package

#: Fingerprints under one variant that are compared directly; more are first cut by finer variants.
CROWDED = 4096
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles (repeats count); 0 for a text without words.

    A text of fewer words is one shingle. A bit is set when it is set in over half the shingle hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = words[start : start + min(_CHUNK, n - start) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([digest(x, 42) for x in map(b" ".join, runs)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_key, fp`` for every row: its text's hash and its fingerprint as a signed long."""
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = np.array([fingerprint(t, shingle) for t in texts(batch)], np.uint64).view(np.int64)
        return pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(fps)], ["doc_id", "text_key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return map_batches(rows, scan, "doc_id long, text_key long, fp long")


def _segments(start: int, width: int, count: int) -> list[tuple[int, int]]:
    cuts = [start + width * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _spanning_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct fingerprints at most ``max_bits`` apart that join them like all such links."""
    apart = fps
    while len(apart):
        reached, apart = [apart[0]], apart[1:]
        while reached and len(apart):
            near = np.bitwise_count(apart ^ reached[-1]) <= max_bits
            seed = reached.pop()
            if near.any():
                found, apart = apart[near], apart[~near]
                yield np.full(len(found), seed), found
                reached.extend(found)


def links_of_bucket(fps: np.ndarray, shared: tuple[int, int], segments: list[tuple[int, int]], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among distinct fingerprints that agree, but for one bit, in the segment ``shared``.

    A crowded bucket is cut again by variants of its other segments' halves, by the same argument.
    """
    if len(fps) <= CROWDED or len(segments) == 1:
        yield from _spanning_links(fps, max_bits)
        return
    for start, width in (half for s in segments if s != shared for half in _segments(*s, 2)):
        segment = np.uint64((1 << width) - 1 << start)
        for bit in range(start, start + width):
            key = fps & segment & ~np.uint64(1 << bit)
            order = np.argsort(key, kind="stable")
            for run in np.split(fps[order], np.flatnonzero(np.diff(key[order])) + 1):
                if len(run) > 1:
                    yield from _spanning_links(run, max_bits)


def fingerprint_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``fp`` exactly as all pairs at most
    ``max_bits`` bits apart do."""
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must be from 0 to 15")
    segments = _segments(0, 64, max_bits // 2 + 1)
    left_out = [(n, bit) for n, (start, width) in enumerate(segments) for bit in range(start, start + width)]
    masks = [(1 << segments[n][1]) - 1 << segments[n][0] & ~(1 << bit) for n, bit in left_out]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = F.array(*(F.struct(F.lit(bit).cast("short").alias("bit"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("rest"))
                         for (_, bit), m in zip(left_out, signed)))
    index = fps.select("fp", F.explode(variants).alias("v")).select("v.bit", "v.rest", "fp")
    ship_package(fps.sparkSession)

    def pairs(run: np.ndarray, bit: int) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(links_of_bucket(run, segments[next(n for n, b in left_out if b == bit)], segments, max_bits))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, rest, fp = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        for last, batch in _with_last(batches):
            if batch is not None:
                bits = np.concatenate([bits, batch.column("bit").to_numpy().astype(np.int64)])
                rest = np.concatenate([rest, batch.column("rest").to_numpy()])
                fp = np.concatenate([fp, batch.column("fp").to_numpy().view(np.uint64)])
            new = np.flatnonzero((np.diff(rest) != 0) | (np.diff(bits) != 0)) + 1
            starts = np.concatenate([[0], new]).astype(np.int64)
            ends = np.append(new, len(fp))
            if not last:  # the last variant may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            size = ends - starts
            two = starts[size == 2]
            near = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= max_bits]
            out = [(fp[near], fp[near + 1])]
            for a, b in zip(starts[size > 2], ends[size > 2]):
                out += pairs(fp[a:b], int(bits[a]))
            left, right = (np.concatenate([x[i] for x in out]).astype(np.uint64).view(np.int64) for i in (0, 1))
            if len(left):
                found = np.unique(np.stack([left, right], 1), axis=0)
                yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
            done = ends[-1] if len(ends) else 0
            bits, rest, fp = bits[done:], rest[done:], fp[done:]

    dealt = index.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    return dealt.mapInArrow(verify, "a long, b long").distinct()


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        if batch.num_rows:
            yield False, batch
    yield True, None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, text_key, fingerprint, component_id, keeper``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and so are all that a
    chain of links reaches; ``component_id`` is the smallest ``doc_id`` reached, the row's own
    included. ``keeper`` marks the row that stands for its group: that of the smallest ``doc_id``, ties
    by the text's hash (so only rows equal in both share the mark). Null and empty texts have
    fingerprint zero and are linked like any other. A null ``doc_id`` counts after every number, so a
    group has a null ``component_id`` only when none of its rows has an id. An empty table gives no
    rows; other columns are ignored.
    """
    members = stored(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    distinct = stored(members.groupBy("fp").agg(first.alias("first")), "distinct-fingerprints")
    reached = stored(connected_components(fingerprint_links(distinct.select("fp"), max_bits)), "components")
    named = distinct.join(reached, distinct.fp == reached.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    groups = named.select("fp", "component").join(firsts, "component").select("fp", "first")
    return members.join(groups, "fp").select(
        "doc_id", "text_key", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("keeper"))


@keeps_columns
def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged."""
    keepers = near_duplicates(docs, shingle, max_bits).filter("keeper").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_key").alias("_text"))
    return keyed(docs).join(keepers, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).drop("_id", "_text")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group every document: three-word shingles, at most three bits apart."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")
