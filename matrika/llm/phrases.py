"""Phrases whose words stand together more often than chance explains.

Top-order marginalisation: every word of a text leads one window of up to five
words, held in lead columns w1 to w5 and padded where the piece of text ends.
Only these longest windows are counted. Every phrase starts some window, so
Spark's ROLLUP, which sums the windows that share their first four, three, two
and one words, gives the counts of all shorter phrases, too.

Windows end early where no frequent phrase can go on: a phrase is at most as
frequent as every two and three words in a row in it. These short runs are
counted by hash, threes only where both their pairs are frequent, and the
frequent ones are held in filters of fixed size. A false hit there makes a
window longer than it need be and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.llm.storage import read_table, stored
from matrika.llm.text_arrays import byte_run_hashes, mix, slices, text_bytes

#: Words in the longest phrase.
WIDTH = 5
_COLUMNS = [f"w{i}" for i in range(1, WIDTH + 1)]
_ENDS = b".,;:!?\n\x0b\x0c\r"


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of a batch's texts, its words' bounds and row numbers, and whether each goes on to the next."""
    data, ends = text_bytes(batch.column("text"))
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    kind = np.zeros(256, np.int8)
    kind[[32, 9]], kind[list(_ENDS)] = 1, 2
    data, kinds = lower[data], kind[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kinds == 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    breaks = ends[:-1][ends[:-1] < len(data)]
    first[breaks] = inside[1:-1][breaks]
    before = breaks[breaks > 0] - 1
    last[before] = inside[1:-1][before]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(ends, starts, "right") - 1
    piece = np.concatenate([[0], np.cumsum(kinds == 2)])[starts]
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    return data, starts, stops, row, joined


class _Runs:
    """Hashes of a batch's words in a row, and which runs of two and three words are frequent."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, self.starts, self.stops, self.row, self.joined = _words(batch)
        self.words = byte_run_hashes(self.data, self.starts, self.stops)
        self.names = batch.column("lang").dictionary_encode()
        names, ends = text_bytes(pa.array(self.names.dictionary.to_pylist(), pa.string()))
        self.langs = byte_run_hashes(names, ends[:-1], ends[1:])[self.names.indices.to_numpy()[self.row]]

    def hashes(self, size: int) -> np.ndarray:
        """A hash of every ``size`` words in a row and their language, by first word."""
        total = self.langs + np.uint64(size)
        for step in range(size):
            total[: len(total) - step] += self.words[step:] * np.uint64(2 * step + 3)
        return mix(total)

    def frequent(self, filters: list[np.ndarray]) -> list[np.ndarray]:
        """For each filter, from pairs on, which words start a frequent run; last, which can start a longer one."""
        found = [self.joined]
        for size, bits in enumerate(filters, 2):
            place = self.hashes(size) & np.uint64(32 * len(bits) - 1)
            known = bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & np.uint32(1)
            found[-1] = found[-1] & known.astype(bool)
            found.append(found[-1] & np.append(found[-1][1:], False))
        return found


def _frequent_runs(docs: DataFrame, least: int, bits: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A filter of 2 ** ``bits`` bits with one set for every run of words found ``least`` times.

    Runs are one word longer than those that ``shorter`` covers.
    """
    known = docs.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                runs = _Runs(rows)
                hashes = runs.hashes(len(known.value) + 2)[runs.frequent(known.value)[-1]]
                found, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["run", "n"])

    frequent = docs.mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("run").bitwiseAND(F.lit((1 << bits) - 1))
    # At most one row for each 32 bits of the filter comes back.
    found = (
        frequent.groupBy(F.shiftright(place, 5).cast("int").alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("set"))
        .toArrow()
    )
    words = np.zeros(1 << (bits - 5), np.uint32)
    words[found["word"].to_numpy()] = found["set"].to_numpy()
    return words


def window_counts(docs: DataFrame, least: int, bits: int = 26) -> DataFrame:
    """lang, lead columns w1 to w5 (NULL where a window has ended) and n, the number of such windows."""
    pairs = _frequent_runs(docs, least, bits, [])
    threes = _frequent_runs(docs, least, bits, [pairs])
    known = docs.sparkSession.sparkContext.broadcast([pairs, threes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                runs = _Runs(rows)
                if not len(runs.starts):
                    continue
                pair, three, _ = runs.frequent(known.value)
                _, example, word = np.unique(runs.words, return_index=True, return_inverse=True)
                raw = runs.data.tobytes()
                spans = zip(runs.starts[example].tolist(), runs.stops[example].tolist())
                texts = pa.array([raw[a:b].decode() for a, b in spans], pa.string())
                # Windows of one word are counted here, by language and word.
                single = np.flatnonzero(~pair)
                keys = runs.names.indices.to_numpy()[runs.row[single]].astype(np.int64) * len(texts) + word[single]
                keys, counts = np.unique(keys, return_counts=True)
                none = [pa.nulls(len(keys), pa.string())] * (WIDTH - 1)
                langs = runs.names.dictionary.take(pa.array(keys // len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [langs, texts.take(pa.array(keys % len(texts))), *none, pa.array(counts)], ["lang", *_COLUMNS, "n"]
                )
                leads = np.flatnonzero(pair)
                columns, alive = [texts.take(pa.array(word[leads]))], np.ones(len(leads), bool)
                for step in range(1, WIDTH):
                    at = np.minimum(leads + step, len(word) - 1)
                    # The window goes on while its last three words in a row are frequent, which none from the last word on are.
                    alive = alive & (pair[leads] if step == 1 else three[np.minimum(leads + step - 2, len(word) - 1)])
                    columns.append(texts.take(pa.array(word[at], mask=~alive)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(pa.array(runs.row[leads])), *columns, pa.array(np.ones(len(leads), np.int64))],
                    ["lang", *_COLUMNS, "n"],
                )

    kind = "lang string, " + ", ".join(f"{c} string" for c in _COLUMNS) + ", n long"
    return docs.mapInArrow(run, kind).groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """lang, words and n of every phrase found at least ``least`` times; the empty phrase has all words' count."""
    level = F.lit(WIDTH) - F.bit_count(F.grouping_id().bitwiseAND(F.lit((1 << WIDTH) - 1))).cast("int")
    summed = windows.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("n"), level.alias("size"), F.grouping_id().alias("rolled"))
    words = F.array_compact(F.array(*_COLUMNS))
    # The total over all languages goes, and so do windows that ended before this level.
    whole = F.col("rolled") < 1 << WIDTH
    return (
        summed.where(whole & ((F.col("n") >= least) | (F.col("size") == 0)))
        .select("lang", words.alias("words"), "n", "size")
        .where(F.size("words") == F.col("size"))
        .drop("size")
    )


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, covered: int = 100) -> DataFrame:
    """The ``most`` strongest phrases of two to five words of each language of ``docs`` (text, lang).

    Words are lower-cased (A-Z) runs between spaces and tabs; punctuation and
    line ends divide a text into pieces that no phrase crosses. A phrase found
    a times, ``least`` or more, is cut in two where its parts, found l and r
    times, explain it best: its score is the smallest floor(1000 * a * n / (l *
    r)) of all cuts, n being all words of the language. Phrases inside a longer
    one found at least ``covered`` percent as often are left out.

    Returns lang, rank, phrase, a, l, r, n and score, by score, then a, then
    phrase. A null lang is ``und``, a null text empty; other columns are
    ignored. A language without such phrases, or an empty table, gives no rows.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(phrase_counts(window_counts(docs, least), least), "phrase_counts")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n"))
    known = counts.where(F.size("words") > 0).select("lang", _text(F.col("words")).alias("phrase"), F.col("n").alias("found"))
    candidates = counts.where(F.size("words") > 1).select("lang", "words", _text(F.col("words")).alias("phrase"), F.col("n").alias("a"))

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select(
        "lang", "phrase", "a", "cut",
        _text(F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
        _text(F.slice("words", F.col("cut") + 1, size)).alias("right"),
    )
    # Products can pass 64 bits; decimals of 38 digits hold them exactly.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", whole["a"] * whole["n"] * F.lit(1000), whole["l"] * whole["r"])
    scored = (
        parts.join(known.select("lang", F.col("phrase").alias("left"), F.col("found").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("found").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    )
    # Every shorter phrase inside a candidate, with the candidate's count.
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: _text(F.slice("words", at, k))))
    )
    inside = (
        candidates.where(size > 2)
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    free = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        free.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
    )


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
