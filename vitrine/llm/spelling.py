"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

A word is also the vector of how often each letter occurs in it. One edit moves that vector by a squared
distance of at most two, and blocks of vectors give all their squared distances as one matrix product
(the Gram matrix). Only pairs that are near by it are compared letter by letter.

Blocks hold words of one length and, within it, of equal counts of six groups of letters. An edit changes one
group's count by one, or moves one letter from a group to another, so a block only meets its own words
and those of 21 neighbours; the other 21 meet it from their side. A block's key is a sum of one odd number
for each letter, wrapped to 64 bits, so a neighbour's key is found by adding and subtracting. Different
counts may share a key by chance, which costs a comparison and changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches, read_table, stored
from vitrine.session import bounded_broadcast, ship_package, work_partitions

#: A word: a run of basic Latin letters and the characters from U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
#: Times as frequent as a variant that its form must be.
DOMINANCE = 2
#: Letters in groups that are about equally frequent in European languages; all others are the sixth group.
GROUPS = ("el", "to", "aib", "nscq", "hrd")
#: Words of a block that are held at once; the rest of a larger block forms parts of its own.
PART_WORDS = 2_048
_CELLS = 1 << 21
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_GROUP = np.array([next((i for i, g in enumerate(GROUPS) if chr(c) in g), len(GROUPS)) for c in range(256)])
_KEYS = np.random.default_rng(7).integers(0, 1 << 63, len(GROUPS) + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_NEIGHBOURS = np.append(_KEYS, np.subtract.outer(_KEYS, _KEYS)[np.triu_indices(len(_KEYS), 1)])
#: Columns of the letter counts: a-z, then U+00C0 to U+00FF.
_COLUMN = np.array([c - 97 if 97 <= c < 123 else max(c - 166, 0) for c in range(256)])
_COLUMNS = 90
_NEAR = "letters binary, n_near long, form struct<rank:long,letters:binary>"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for every word of ``min_length`` letters that occurs ``min_count`` times in ``docs(text)``;
    A-Z count as a-z."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word")).filter(F.length("word") >= min_length)
    return _counted(found.select(_lowered().alias("word")), min_length, min_count)


def _lowered() -> Column:
    return F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))


def _counted(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the words one after another, where each word begins, and its length."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), np.cumsum(sizes) - sizes, sizes


def in_blocks(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``words(letters, n)`` as members of their own blocks (``guest`` false) and as guests of those that they
    have to meet, with the part of the block."""
    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        letters, starts, sizes = _letters(batch.column("letters"))
        own = np.add.reduceat(_KEYS[_GROUP[letters]], starts) if len(starts) else np.empty(0, np.uint64)
        met = (own[:, None] + _NEIGHBOURS).view(np.int64)
        return pa.record_batch([*batch.columns, pa.array(own.view(np.int64)), pa.FixedSizeListArray.from_arrays(pa.array(met.ravel()), len(_NEIGHBOURS)).cast(pa.list_(pa.int64()))],
                               ["letters", "n", "block", "met"])

    keyed = stored(map_batches(words.select("letters", "n"), keys, "letters binary, n long, block long, met array<long>"), "letter-counts")
    large = keyed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / part_words).cast("int").alias("parts")).filter(F.col("parts") > 1)
    large = bounded_broadcast(stored(large, "large-blocks"))
    parts, own = F.coalesce("parts", F.lit(1)), F.pmod(F.xxhash64("letters"), F.coalesce("parts", F.lit(1))).cast("int")
    members = keyed.join(large, "block", "left").select("block", own.alias("part"), F.lit(False).alias("guest"), "letters", "n")
    visitors = keyed.select(F.explode("met").alias("block"), "letters", "n").join(large, "block", "left").select(
        "block", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("guest"), "letters", "n")
    # parts of one block meet each other once, from the later part's words
    others = keyed.join(large, "block").filter(own > 0).select(
        "block", F.explode(F.sequence(F.lit(0), own - 1)).alias("part"), F.lit(True).alias("guest"), "letters", "n")
    return members.unionByName(visitors).unionByName(others)


def _one_edit(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of different words, whose lengths differ by at most one, whether one edit tells them apart."""
    short, long = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    near, at = np.zeros(len(a), bool), 0
    while at < len(a):
        step = slice(at, at + max(1, _CELLS // (int(sizes[long[at : at + (_CELLS >> 4)]].max()) + 1)))
        place = np.arange(sizes[long[step]].max())
        x, y = (letters[np.minimum(starts[w][:, None] + place, len(letters) - 1)] for w in (short[step], long[step]))
        within, same = place < sizes[short[step]][:, None], sizes[short[step]] == sizes[long[step]]
        differs = (x != y) & within
        after = np.maximum.accumulate(differs, axis=1)[:, :-1] & within[:, :-1]
        shifted = (after & (x[:, :-1] != y[:, 1:])).any(1) | (~same & differs[:, -1])
        near[step] = np.where(same, differs.sum(1) == 1, ~shifted)
        at = step.stop
    return near


def near_words(blocks: DataFrame) -> DataFrame:
    """``letters, n_near, form``: partial counts of each word's near words, and the best of them."""
    ship_package(blocks.sparkSession)

    def pairs(counts: np.ndarray, norms: np.ndarray, own: np.ndarray, others: np.ndarray, among: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        used = np.flatnonzero(counts[own].any(0))
        mine, rows = counts[np.ix_(own, used)], max(1, _CELLS // len(own))
        for at in range(0, len(others), rows):
            some = others[at : at + rows]
            near = norms[own][:, None] + norms[some] - 2 * (mine @ counts[np.ix_(some, used)].T) <= 2
            i, j = np.nonzero(near)
            kept = own[i] < some[j] if among else slice(None)
            yield own[i][kept], some[j][kept]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met = None, False  # the members of a block that may go on in the next batch; whether they met each other
        for last, batch in _with_last(batches):
            present = [b for b in (held, batch) if b is not None and b.num_rows]
            if not present:
                continue
            rows = pa.concat_batches(present)
            block, part, guest, n = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("block", "part", "guest", "n"))
            letters, starts, sizes = _letters(rows.column("letters"))
            exact = np.float32 if sizes.max() < 4096 else np.float64  # holds the squares of a word's length
            counts = np.bincount(np.repeat(np.arange(len(n)) * _COLUMNS, sizes) + _COLUMN[letters], minlength=len(n) * _COLUMNS).reshape(-1, _COLUMNS).astype(exact)
            norms, found = (counts**2).sum(1), []
            begins = np.concatenate([[0], np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0)) + 1])
            ends = np.append(begins[1:], len(n))
            members = np.add.reduceat(~guest, begins)
            for run in np.flatnonzero((members > 0) & (ends - begins > 1)):
                begin, end, open_ = begins[run], ends[run], not last and run == len(begins) - 1
                own, guests = np.arange(begin, begin + members[run]), np.arange(begin + members[run], end)
                if not (met and run == 0) and not (open_ and not len(guests)):
                    found += pairs(counts, norms, own, own, True)
                found += pairs(counts, norms, own, guests, False) if len(guests) else ()
            tail = slice(begins[-1], begins[-1] + members[-1])
            met = bool(members[-1]) and (bool(members[-1] < ends[-1] - begins[-1]) or met and len(begins) == 1)
            held = rows.slice(tail.start, tail.stop - tail.start)
            a, b = (np.concatenate([np.empty(0, np.int64), *(p[i] for p in found)]) for i in (0, 1))
            if len(a):
                kept = _one_edit(letters, starts, sizes, a, b)
                word, other = np.concatenate([a[kept], b[kept]]), np.concatenate([b[kept], a[kept]])
                yield best(rows.column("letters"), n, word, other)

    def best(letters: pa.Array, n: np.ndarray, word: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        rank = np.empty(len(letters), np.int64)
        rank[pc.sort_indices(letters).to_numpy()] = np.arange(len(letters))
        order = np.lexsort((rank[other], -n[other], word))
        first = np.flatnonzero(np.diff(word[order], prepend=-1))
        forms = other[order][first]
        form = pa.StructArray.from_arrays([pa.array(-n[forms]), letters.take(pa.array(forms))], ["rank", "letters"])
        return pa.record_batch([letters.take(pa.array(word[order][first])), pa.array(np.diff(np.append(first, len(order)))), form], ["letters", "n_near", "form"])

    dealt = blocks.repartition(work_partitions(blocks.sparkSession), "block", "part").sortWithinPartitions("block", "part", "guest")
    return dealt.mapInArrow(compare, _NEAR).groupBy("letters").agg(F.sum("n_near").alias("n_near"), F.min("form").alias("form"))


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None


def spelling_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Group the words of ``counts(word, n)``, all different, by spelling: ``word, form, root, n, n_near, form_n``.

    Two words are near if one inserted, deleted or replaced letter tells them apart; ``n_near`` counts a
    word's near words. The most frequent of them (ties: the first by code points) is its ``form`` if it
    occurs at least ``dominance`` times as often, which must be more than once. ``root`` is where the forms
    end, the word itself if it has none. An empty table gives no rows.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    words = stored(counts.select(F.encode("word", "ISO-8859-1").alias("letters"), "n"), "words")
    near = near_words(in_blocks(words))
    likely = words.join(near, "letters", "left").select(
        "letters", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(-F.col("form.rank") >= dominance * F.col("n"), F.col("form")).alias("form"))
    found = stored(likely, "near-words")
    # A form is at least twice as frequent as its word, which bounds the way to the root; each step doubles what is covered.
    most = found.agg(F.max("n")).first()[0] or 1
    ways = found.filter("form is not null").select("letters", F.col("form.letters").alias("root"))

    def further(ways: DataFrame, _: int) -> DataFrame:
        onward = ways.select(F.col("letters").alias("root"), F.col("root").alias("next"))
        return stored(ways.join(onward, "root", "left").select("letters", F.coalesce("next", "root").alias("root")), "roots")

    roots = reduce(further, range(math.ceil(math.log2(math.log2(most) + 1))), ways)
    spelled = lambda c: F.decode(c, "ISO-8859-1")
    return found.join(roots, "letters", "left").select(
        spelled(F.col("letters")).alias("word"), spelled(F.col("form.letters")).alias("form"), spelled(F.coalesce("root", "letters")).alias("root"),
        "n", "n_near", (-F.col("form.rank")).alias("form_n"))


def damaged_words(docs: DataFrame, every: int = 97) -> DataFrame:
    """``word`` for every word of ``docs(doc_id, text)``, lower-cased, with a letter deleted from one in
    ``every`` pairs of document and word, as typing errors would: known errors to look for."""
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word"))
    hashed = found.select(_lowered().alias("word"), "id").withColumn("h", F.crc32(F.concat_ws(":", "id", "word").cast("binary")))
    place = (F.col("h") % F.length("word")).cast("int")
    return hashed.select(F.when(F.col("h") % every == 0, F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))).otherwise(F.col("word")).alias("word"))


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which get a letter deleted first."""
    return spelling_variants(_counted(damaged_words(read_table(spark, folder, "documents")), MIN_LENGTH, MIN_COUNT))
