"""Benchmark passages in training documents, found through a positional inverted index.

``build_index`` stores, for segments of whole documents, every word's sorted positions. ``search``
looks benchmark windows up in each segment: it starts from the positions of a window's rarest word,
moved back by the word's place in the window, and keeps those that the next rarer words confirm at
theirs. Exact phrases need every word at its place; near matches allow each word to be off by
``slop`` places. Segments are searched where they lie, so nothing is shuffled, and one index
serves any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import keeps_columns, keyed, read_table, stored, texts, word_codes
from vitrine.session import ship_package

#: Words that a passage must share with a benchmark item.
WINDOW = 10
#: Benchmark words looked up in one pass over the index, about 300 MB of windows; larger benchmarks take several passes.
PASS_WORDS = 500_000
#: Free places between two documents of a segment, more than any window can bridge.
_GAP = 64
_SEGMENT_BYTES = 8 << 20
_CANDIDATES = 4 << 20
#: Letters, digits and all characters beyond ASCII make words; A-Z count as a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

INDEX = "segment long, doc_ids array<long>, text_keys array<long>, lengths array<int>, words array<binary>, counts array<int>, positions array<int>"
MATCHES = ("segment long, place int, doc_id long, text_key long, n_words long, spans array<struct<start:int,stop:int>>, "
           "items array<string>, near_items array<string>")


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``docs(doc_id, text)``, one row per segment of whole documents.

    Every row of ``docs`` gets its place in a segment, whatever its id; a null text has no words.
    """
    ship_package(docs.sparkSession)

    def segment(number: int, ids: list[int | None], keys: list[int], split: list[list[bytes]]) -> pa.RecordBatch:
        lengths = np.fromiter(map(len, split), np.int32, len(split))
        codes, words = word_codes([w for words in split for w in words])
        places = np.arange(len(codes)) + np.repeat(np.arange(len(split)) * _GAP, lengths)
        order = np.argsort(codes, kind="stable")
        lists = ([ids], [keys], [lengths], [words], [np.bincount(codes, minlength=len(words)).astype(np.int32)], [places[order].astype(np.int32)])
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32())
        return pa.record_batch([pa.array([number], pa.int64()), *(pa.array(x, pa.list_(k)) for x, k in zip(lists, kinds))],
                               ["segment", "doc_ids", "text_keys", "lengths", "words", "counts", "positions"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, keys, held, size = [], [], [], 0
            for doc_id, key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), texts(batch)):
                if held and size + len(text) > _SEGMENT_BYTES:
                    yield segment(number, ids, keys, held)
                    ids, keys, held, size, number = [], [], [], 0, number + 1
                ids.append(doc_id)
                keys.append(key)
                held.append(words_of(text))
                size += len(text)
            if held:
                yield segment(number, ids, keys, held)
                number += 1

    return stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, INDEX), "positional-index", rows_at_once=1)


class Windows:
    """The distinct word windows of benchmark items, as rows of word numbers (-1 fills short ones).

    Windows of an item without an id are found like all others, but name no item.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], width: int = WINDOW) -> None:
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + width]), set()).update([] if item is None else [item])
        numbers: dict[bytes, int] = {}
        self.rows = np.full((len(owners), width), -1, np.int64)
        for row, window in zip(self.rows, owners):
            row[: len(window)] = [numbers.setdefault(w, len(numbers)) for w in window]
        self.lengths = (self.rows >= 0).sum(1)
        self.words, self.owners = list(numbers), [sorted(x) for x in owners.values()]


def find(windows: Windows, words: pa.Array, counts: np.ndarray, positions: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in a segment: their numbers and the positions of their first words."""
    none = np.empty(0, np.int64)
    if not len(windows.rows) or not len(positions):
        return none, none
    code = pc.fill_null(pc.index_in(pa.array(windows.words, pa.binary()), value_set=words), -1).to_numpy().astype(np.int64)
    counts = counts.astype(np.int64)
    total, first = np.where(code >= 0, counts[code], 0), np.cumsum(counts) - counts
    absent = np.iinfo(np.int64).max
    often = np.where(windows.rows >= 0, total[windows.rows], absent)
    there = np.flatnonzero((often > 0).all(1))
    if not len(there):
        return none, none
    rare = np.argsort(often[there], axis=1, kind="stable")
    span = int(positions.max()) + 2 * _GAP
    keys = np.repeat(np.arange(len(counts)), counts) * span + positions + _GAP
    rows, found = code[windows.rows[there]], []
    starts = often[there, rare[:, 0]]
    for part in np.split(np.arange(len(there)), np.flatnonzero(np.diff(np.cumsum(starts) // _CANDIDATES)) + 1):
        each = starts[part]
        window = np.repeat(part, each)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(each) - each, each)
        place = rare[window, 0]
        at = positions[first[rows[window, place]] + nth] - place
        for k in range(1, rows.shape[1]):
            place = rare[window, k]
            filler = windows.rows[there[window], place] < 0
            want = rows[window, place] * span + at + place + _GAP
            hit = np.searchsorted(keys, want - slop)
            kept = filler | (keys[np.minimum(hit, len(keys) - 1)] <= want + slop) & (hit < len(keys))
            window, at = window[kept], at[kept]
        found.append((there[window], at))
    return np.concatenate([w for w, _ in found]), np.concatenate([a for _, a in found])


def search(index: DataFrame, windows: Windows, slop: int = 2) -> DataFrame:
    """One row per indexed document: the word spans that repeat a window, the items they are from, and
    the items of which some window occurs with words up to ``slop`` places off."""
    if not 0 <= slop <= _GAP - windows.rows.shape[1]:
        raise ValueError("slop is too large for this window")
    ship_package(index.sparkSession)

    def items(window: np.ndarray, doc: np.ndarray, n: int) -> list[list[str]]:
        out: list[set[str]] = [set() for _ in range(n)]
        for d, w in np.unique(np.stack([doc, window], 1), axis=0).tolist():
            out[d].update(windows.owners[w])
        return [sorted(x) for x in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, counts, positions, lengths, ids, keys = (batch.column(c)[i].values for c in ("words", "counts", "positions", "lengths", "doc_ids", "text_keys"))
                lengths, positions = lengths.to_numpy().astype(np.int64), positions.to_numpy().astype(np.int64)
                begins = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * _GAP
                of = lambda at: np.searchsorted(begins, at, "right") - 1
                window, at = find(windows, words, counts.to_numpy(), positions)
                near, near_at = find(windows, words, counts.to_numpy(), positions, slop)
                order = np.argsort(at, kind="stable")
                spans: list[list[dict[str, int]]] = [[] for _ in lengths]
                for start, stop in zip(at[order].tolist(), (at + windows.lengths[window])[order].tolist()):
                    mine = spans[d := int(of(start))]
                    start, stop = start - int(begins[d]), stop - int(begins[d])
                    if mine and start <= mine[-1]["stop"]:
                        mine[-1]["stop"] = max(stop, mine[-1]["stop"])
                    else:
                        mine.append({"start": start, "stop": stop})
                n = len(lengths)
                # a near match may begin up to slop places before its document does
                yield pa.record_batch([
                    pa.array([batch.column("segment")[i].as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), ids, keys, pa.array(lengths),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array(items(window, of(at), n), pa.list_(pa.string())),
                    pa.array(items(near, of(near_at + slop), n), pa.list_(pa.string()))],
                    ["segment", "place", "doc_id", "text_key", "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(run, MATCHES)


def benchmark_passes(benchmark: DataFrame, pass_words: int = PASS_WORDS) -> list[DataFrame]:
    """The benchmark's items in portions of bounded size; items without a text are passed over."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // (6 * pass_words) + 1
    return [items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n) for n in range(passes)]


def contamination(docs: DataFrame, benchmark: DataFrame, slop: int = 2, pass_words: int = PASS_WORDS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with what it shares with ``benchmark(item_id, text)``.

    ``n_hit`` counts the words inside any occurrence of a window of ten consecutive item words (an
    item of fewer words is one window); ``n_items`` and ``items_sha256`` name the items with such
    windows; ``n_near_items`` counts items with a window whose words are at most ``slop`` places off.
    An item id that repeats is one item. An item without an id counts in ``n_hit`` and ``contaminated`` only. Null and empty texts share nothing; other columns are ignored.
    A benchmark of more than ``pass_words`` words is searched in portions; each portion's matches are written before the next is
    loaded, so the driver holds one at a time.
    """
    index = build_index(docs)
    portions = benchmark_passes(benchmark, pass_words)
    found = lambda items: search(index, Windows([(r.item, bytes(r.text)) for r in items.collect()]), slop)
    passes = [found(items) if len(portions) == 1 else stored(found(items), "benchmark-matches") for items in portions]
    together = passes[0] if len(passes) == 1 else reduce(DataFrame.union, passes).groupBy("segment", "place", "doc_id", "text_key", "n_words").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")))
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("stop")), lambda done, s: F.struct(
        (done.n + F.greatest(F.lit(0), s.stop - F.greatest(s.start, done.stop))).alias("n"), F.greatest(done.stop, s.stop).alias("stop")), lambda done: done.n)
    items = F.array_sort(F.array_distinct("items"))
    return together.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        F.size(F.array_distinct("near_items")).cast("long").alias("n_near_items"), "spans", "text_key")


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, in windows of ten words."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("spans", "text_key")


@keeps_columns
def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a benchmark window, all columns unchanged; rows with a null or
    repeated id are judged by their own text."""
    found = contamination(docs, benchmark).filter("contaminated").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_key").alias("_text"))
    return keyed(docs).join(found, ["_id", "_text"], "left_anti").drop("_id", "_text")
