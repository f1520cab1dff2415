"""Topics learned from the texts themselves: groups of documents that use the same words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrika.llm.text_arrays import slices, word_hashes

#: Words are counted in so many places by their hash.
PLACES = 1 << 14


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, ends = word_hashes(texts)
    return (words % np.uint64(PLACES)).astype(np.int64), ends


class TopicModel:
    """A mixture of word distributions; ``scores`` has the logarithm of each word's share in each topic."""

    def __init__(self, scores: np.ndarray, weights: np.ndarray):
        self.scores, self.weights = scores, weights

    def assign(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The likeliest topic of every whole text (null without words), and its number of words."""
        return self.assign_words(*_places(texts))

    def assign_words(self, places: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The same from the words' places and each text's offsets into them."""
        sizes = np.diff(ends)
        filled = np.flatnonzero(sizes)
        topic = np.zeros(len(sizes), np.int32)
        if len(filled):
            totals = np.stack([np.add.reduceat(row[places], ends[filled]) for row in self.scores], axis=1)
            topic[filled] = (totals + self.weights).argmax(axis=1)
        return pa.array(topic, mask=sizes == 0), sizes


def _model(words: np.ndarray, members: np.ndarray) -> TopicModel:
    """The model for each topic's word counts by place, and its number of texts."""
    words = words + 0.05
    scores = np.log(words / words.sum(axis=1, keepdims=True)).astype(np.float32)
    return TopicModel(scores, np.log((members + 1) / (members.sum() + len(members))))


def fit_topics(owner: np.ndarray, places: np.ndarray, counts: np.ndarray, topics: int, turns: int = 25) -> TopicModel:
    """Expectation-maximisation on word counts (document, place, count), from a fixed random start."""
    size = int(owner.max(initial=-1)) + 1
    order = np.random.default_rng(7).permutation(max(size, 1))
    # Each topic starts from the words of a few documents of its own.
    member = np.zeros((size, topics))
    seeds = order[: min(size, 8 * topics)]
    member[seeds, np.arange(len(seeds)) % topics] = 1
    model = None
    for _ in range(turns):
        words = np.stack([np.bincount(places, counts * member[owner, k], PLACES) for k in range(topics)])
        model = _model(words, member.sum(axis=0))
        likely = np.stack([np.bincount(owner, counts * row[places], size) for row in model.scores], axis=1) + model.weights
        likely = np.exp(likely - likely.max(axis=1, keepdims=True, initial=-np.inf))
        fresh = likely / likely.sum(axis=1, keepdims=True)
        if np.abs(fresh - member).max(initial=0) < 1e-3:
            break
        member = fresh
    return model


def _recount(docs: DataFrame, model: TopicModel) -> np.ndarray:
    """Word counts by topic and place, then texts by topic, with every text of ``docs`` in its likeliest topic."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    topics = len(model.scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(topics * (PLACES + 1), np.int64)
        for batch in batches:
            for rows in slices(batch):
                places, ends = _places(rows.column("text"))
                found, sizes = shipped.value.assign_words(places, ends)
                topic = found.fill_null(0).to_numpy().astype(np.int64)
                totals += np.bincount(np.repeat(topic, sizes) * PLACES + places, minlength=len(totals))
                totals += np.bincount(topic[sizes > 0] + topics * PLACES, minlength=len(totals))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "n"])

    # One row for each topic and place at most, however many texts there are.
    summed = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(topics * (PLACES + 1), np.int64)
    totals[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return totals


def train_topics(docs: DataFrame, topics: int = 12, sample_docs: int = 3000, turns: int = 5) -> TopicModel:
    """Learn ``topics`` groups from all texts.

    About ``sample_docs`` whole texts, chosen by a hash of the text, only give
    the start. Then every text is put in its likeliest topic and the words of
    each topic are counted anew, until nothing moves or ``turns`` times. Topics
    may follow languages, whose texts share few words.
    """
    total = docs.count()
    draw = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                places, ends = _places(rows.column("text"))
                found = [np.unique(places[a:b], return_counts=True) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([list(part[i]) for part in found], pa.list_(pa.int32())) for i in (0, 1)], ["places", "counts"]
                )

    # Copies of a text share its hash, so one text that is very common could overfill the sample.
    chosen = docs.select("text").where(draw < sample_docs / max(total, 1)).dropDuplicates()
    sample = chosen.mapInArrow(run, "places array<int>, counts array<int>").toArrow()
    lists = sample["places"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    model = fit_topics(owner, lists.values.to_numpy(), sample["counts"].combine_chunks().values.to_numpy(), topics)
    before = None
    for _ in range(turns):
        totals = _recount(docs, model)
        if before is not None and np.array_equal(totals, before):
            break
        before, words = totals, totals[: topics * PLACES].reshape(topics, PLACES)
        model = _model(words, totals[topics * PLACES :])
    return model
