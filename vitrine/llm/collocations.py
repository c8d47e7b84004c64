"""Phrases whose words belong together, from counts of word windows.

Every word starts one window: itself and the words that follow it in its piece of text, in columns of
their own, up to the longest phrase, padded with nulls where the piece ends. Only these longest windows
are counted. A ``ROLLUP`` over the window's columns then adds them up by successively shorter prefixes, which
gives the count of every shorter phrase, because each occurrence of a phrase begins exactly one window.

A phrase that counts has no rarer part. So runs of two and then three words are first counted by their hash,
and a window is padded from where a run in it is too rare. That leaves the counts of all frequent
phrases as they are and keeps the countless windows that occur once out of the shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches, read_table, stored, texts, word_codes

#: Occurrences a phrase needs, and words it has at most.
MIN_COUNT, LONGEST = 30, 4
#: A phrase is dropped if a longer one around it occurs at least this many times in a hundred of its own.
ABSORBED_PERCENT = 80
#: Phrases returned for each language.
TOP = 2_000
#: Bits of a run's hash, and of the map of frequent runs that every task gets: at most 128 MB.
_HASH_BITS, _MAP_BITS = 40, 30
#: Text worked on at once; its words take some fifty times as much memory.
_PORTION_BYTES = 2 << 20
_BREAK = b"."
#: A-Z as a-z; every character that ends a piece of text as a full stop.
_FOLD = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)).lower()


class FrequentRuns:
    """A map of the hashes of frequent runs; a rare run may seem frequent, never the other way round."""

    def __init__(self, bits: int, rows: list) -> None:
        self.shift = np.uint64(_HASH_BITS - bits)
        self.map = np.zeros(1 << bits - 3, np.uint8)
        for row in rows:
            self.map[row.bucket << 12 : row.bucket + 1 << 12] = np.frombuffer(row.found, np.uint8)

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash whether its run may be frequent."""
        place = hashes >> self.shift
        return (self.map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """For each language its words in text order, as codes, and the distinct words; the code of ``_BREAK``
    stands between pieces."""
    parts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
        parts.setdefault(lang, []).append(text.translate(_FOLD))
    for lang, folded in parts.items():
        yield lang, *word_codes([_BREAK, *_BREAK.join(folded).replace(_BREAK, b" . ").split(), _BREAK])


def _runs(lang: str, codes: np.ndarray, words: list[bytes], frequent: list[FrequentRuns]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of two words, three and so on: whether one begins at each place, and its hash.

    A run may begin where its words lie in one piece and its shorter runs are frequent, as far as known.
    """
    seed, word = zlib.crc32(lang.encode()), codes != words.index(_BREAK)
    each = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))[codes]
    there, hashes = word, each
    for size in range(2, LONGEST + 1):
        there = there[:-1] & there[1:]
        hashes = _mixed(hashes[:-1], each[size - 1 :])
        if size - 2 < len(frequent):
            at = np.flatnonzero(there)
            there[at] = frequent[size - 2].among(hashes[at] >> np.uint64(64 - _HASH_BITS))
        yield there, hashes


def frequent_runs(docs: DataFrame, shorter: list[FrequentRuns], min_count: int) -> FrequentRuns:
    """The runs one word longer than the longest of ``shorter`` that occur ``min_count`` times."""
    known = docs.sparkSession.sparkContext.broadcast(shorter)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for lang, codes, words in _by_language(batch):
            for size, (there, hashes) in enumerate(_runs(lang, codes, words, known.value), 2):
                if size == len(known.value) + 2:
                    found.append(hashes[there] >> np.uint64(64 - _HASH_BITS))
                    break
        runs, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        return pa.record_batch([pa.array(runs.astype(np.int64)), pa.array(counts)], ["run", "n"])

    counted = map_batches(docs, scan, "run long, n long", _PORTION_BYTES).groupBy("run").agg(F.sum("n").alias("n"))
    often = stored(counted.filter(F.col("n") >= min_count).select("run"), "frequent-runs")
    bits = min(_MAP_BITS, max(20, (32 * often.count()).bit_length()))
    place = F.shiftright("run", _HASH_BITS - bits)
    return FrequentRuns(bits, often.groupBy(F.shiftright(place, 15).alias("bucket")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("found")).collect())


def windows(docs: DataFrame, frequent: list[FrequentRuns]) -> DataFrame:
    """``lang, w1 … w4, n``: the windows that begin at the words of ``docs``, partly counted."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)
    columns = [f"w{i}" for i in range(1, LONGEST + 1)]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[list[pa.Array]] = []
        for lang, codes, words in _by_language(batch):
            runs = [np.append(there, np.zeros(len(codes) - len(there), bool)) for there, _ in _runs(lang, codes, words, known.value)]
            alone = np.bincount(codes[~runs[0]], minlength=len(words))
            alone[words.index(_BREAK)] = 0
            single, start, spelled = np.flatnonzero(alone), np.flatnonzero(runs[0]), pa.array(words, pa.binary())
            taken = [pa.array(np.append(single, codes[start]))]
            for i, run in enumerate(runs, 1):
                follows = codes[np.minimum(start + i, len(codes) - 1)]
                taken.append(pa.array(np.append(np.zeros(len(single), np.int64), follows), mask=np.append(np.ones(len(single), bool), ~run[start])))
            n = np.append(alone[single], np.ones(len(start), np.int64))
            found.append([pa.array([lang]).take(pa.array(np.zeros(len(n), np.int64))), *(spelled.take(t).cast(pa.string()) for t in taken), pa.array(n)])
        return pa.record_batch([pa.concat_arrays(x) for x in zip(*found)], ["lang", *columns, "n"])

    return map_batches(docs, scan, f"lang string, {', '.join(f'{c} string' for c in columns)}, n long", _PORTION_BYTES)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, f`` of every run of one to four words that occurs ``min_count`` times in a language, and
    with no words the number of all its words, from ``docs(lang, text)``."""
    frequent: list[FrequentRuns] = []
    for _ in range(2):
        frequent.append(frequent_runs(docs, frequent, min_count))
    columns = [f"w{i}" for i in range(1, LONGEST + 1)]
    longest = windows(docs, frequent).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = longest.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    size = F.lit(LONGEST) - F.bit_count("left_out")
    words = F.array_compact(F.array(*columns))
    # a prefix that reaches into the padding repeats a shorter one
    whole = summed.filter(F.col("lang").isNotNull() & (F.size(words) == size) & ((size == 0) | (F.col("f") >= min_count)))
    return stored(whole.select("lang", words.alias("words"), "f"), "phrase-counts")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(lang, text)`` whose words go together most.

    A phrase of two to four words that occurs ``a >= min_count`` times is cut where its parts, which occur
    ``l`` and ``r`` times, tell least of each other: ``score`` is the lowest ``2000000 * a / (l + r)``,
    rounded down. Phrases are left out if a longer one around them occurs almost as often. ``n`` counts all
    words of the language. Ties go to the more frequent phrase, then to the first in byte order.

    A null language is ``und``, a null text has no words, repeated rows count each time, and other columns
    are ignored. An empty table gives no rows.
    """
    known = phrase_counts(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text"), min_count)
    phrases = known.filter(F.size("words") >= 2).withColumnRenamed("f", "a")
    size = F.size("words")
    longer = phrases.filter(size > 2).select("lang", F.col("a").alias("around"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))).alias("words"))
    absorbed = longer.groupBy("lang", "words").agg(F.max("around").alias("around"))
    left_over = phrases.join(absorbed, ["lang", "words"], "left").filter(
        F.col("around").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("around") < F.lit(absorbed_percent).cast("decimal(20,0)") * F.col("a")))
    cuts = left_over.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).withColumns(
        {"first": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, size)})
    parts = known.filter(F.size("words") > 0)
    scored = cuts.join(parts.select("lang", F.col("words").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        parts.select("lang", F.col("words").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)")
    lowest = scored.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    named = lowest.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    total = known.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    ranked = named.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as place").filter(F.col("place") <= top)
    return ranked.join(total, "lang").select("lang", F.col("place").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
