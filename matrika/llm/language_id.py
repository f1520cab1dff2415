"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams of one to three
characters, letters lower-cased and everything else read as a space. The model
is trained with the follow-the-regularised-leader method under an elastic-net
penalty, which leaves most weights at zero, on a bounded sample of labelled
texts. A part of the sample that the training does not see then sets the
temperature by which scores become probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.storage import read_table
from matrika.llm.text_arrays import mix, slices

#: Hashed features.
FEATURES = 1 << 16
#: The prediction for texts without a letter.
UNDETERMINED = "und"
#: Added to a text's length, so that short texts give less certain scores.
_SMOOTHING = 20
_SCALE = 100.0


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams: (3, characters) features of those starting at each character, offsets, has_letter.

    Texts are set apart by two spaces, which count to the one before.
    """
    plain = [f"{text or ''}  ".lower() for text in texts.to_pylist()]
    codes = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)))])
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    grams = np.zeros((3, len(codes)), np.int32)
    joined = np.zeros(len(codes), np.uint64)
    for n in range(3):
        joined[: len(codes) - n] = (joined[: len(codes) - n] << np.uint64(21)) | codes[n:]
        grams[n] = mix(joined + np.uint64(n)) >> np.uint64(48)
    return grams, ends, np.add.reduceat(letter, ends[:-1]) > 0 if len(plain) else np.zeros(0, bool)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and, for each, one weight for each feature, IDF and temperature included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most likely language of each whole text and its probability."""
        if not len(texts) or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        grams, ends, has_letter = ngram_features(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for j, weights in enumerate(self.weights):
            found = weights[grams[0]] + weights[grams[1]] + weights[grams[2]]
            scores[:, j] = np.add.reduceat(found, ends[:-1], dtype=np.float64)
        chances = _softmax(scores / (np.diff(ends)[:, None] + _SMOOTHING) + self.bias)
        best = chances.argmax(axis=1)
        names = [self.languages[i] if known else UNDETERMINED for i, known in zip(best, has_letter)]
        return names, np.where(has_letter, chances.max(axis=1), 0.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _train_ftrl(
    row: Callable[[int], tuple[np.ndarray, np.ndarray]],
    seen: np.ndarray,
    labels: np.ndarray,
    classes: int,
    epochs: int = 6,
    batch: int = 32,
    rate: float = 0.5,
    l1: float = 0.01,
    l2: float = 0.001,
) -> np.ndarray:
    """Weights (features, classes) by follow-the-regularised-leader over shuffled batches.

    ``row`` gives the features and values of a text; those numbered in ``seen`` are learned from.
    """
    z = np.zeros((FEATURES + 1, classes))
    squares = np.zeros_like(z)
    random = np.random.default_rng(0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        order = seen[random.permutation(len(seen))]
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            rows = [row(i) for i in chosen]
            active, column = np.unique(np.concatenate([at for at, _ in rows]), return_inverse=True)
            x = np.zeros((len(chosen), len(active)))
            x[np.repeat(np.arange(len(chosen)), [len(at) for at, _ in rows]), column] = np.concatenate(
                [values for _, values in rows]
            )
            now = weights(active)
            error = _softmax(x @ now)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            slope = x.T @ error / len(chosen)
            grown = squares[active] + slope**2
            z[active] += slope - (np.sqrt(grown) - np.sqrt(squares[active])) / rate * now
            squares[active] = grown
    return weights(slice(None))


def fit(features: list[np.ndarray], counts: list[np.ndarray], lengths: np.ndarray, langs: list[str]) -> LanguageModel:
    """Train on n-gram counts of labelled texts; every fifth text sets the temperature."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0))
    labels = np.searchsorted(languages, langs)
    present = np.zeros(FEATURES, np.int64)
    for found in features:
        present[found] += 1
    idf = np.log((1 + len(langs)) / (1 + present)) + 1

    def row(i: int) -> tuple[np.ndarray, np.ndarray]:
        # Made anew for each use: all rows at once would take several times the counts' memory.
        values = _SCALE * counts[i] * idf[features[i]] / (lengths[i] + _SMOOTHING)
        return np.append(features[i], FEATURES), np.append(values, 1.0)

    apart = np.arange(len(langs)) % 5 == 4
    seen = np.flatnonzero(~apart)
    learned = _train_ftrl(row, seen, labels, len(languages))
    kept = np.flatnonzero(apart) if apart.any() else seen
    scores = np.array([values @ learned[at] for at, values in map(row, kept)])
    heats = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(kept)), labels[kept]] + 1e-12).mean() for t in heats]
    heat = heats[int(np.argmin(loss))]
    table = (_SCALE * idf[:, None] * learned[:-1] / heat).T
    return LanguageModel(languages, np.ascontiguousarray(table, np.float32), learned[-1] / heat)


def train_language_model(docs: DataFrame, sample_docs: int = 4000, max_languages: int = 500) -> LanguageModel:
    """Fit a model to ``docs`` (doc_id, text, lang), whose null langs are left out.

    The training takes at most about ``sample_docs`` texts, whole and shared
    evenly among the languages, chosen by a hash of doc_id; nothing else is
    brought to Spark's driver. More than ``max_languages`` different labels
    are an error, as they are no list of languages. Without a labelled text
    the model predicts nothing but ``und``.
    """
    labelled = docs.where("lang is not null and doc_id is not null and text is not null")
    sizes = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} different values of lang")
    if not sizes:
        return fit([], [], np.zeros(0), [])
    share = sample_docs / len(sizes)
    rates = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, share / row["count"]))])
    draw = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                grams, ends, _ = ngram_features(rows.column("text"))
                found = [
                    np.unique(grams[:, a:b], return_counts=True) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("lang"),
                        pa.array(np.diff(ends)),
                        pa.array([f for f, _ in found], pa.list_(pa.int32())),
                        pa.array([c for _, c in found], pa.list_(pa.int32())),
                    ],
                    ["doc_id", "lang", "length", "features", "counts"],
                )

    sample = (
        labelled.where(draw < rates[F.col("lang")])
        .select("doc_id", "text", "lang")
        .mapInArrow(run, "doc_id long, lang string, length long, features array<int>, counts array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    lists = ([x.values.to_numpy() for x in sample.column(name)] for name in ("features", "counts"))
    return fit(*lists, sample.column("length").to_numpy(), sample.column("lang").to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text, from nothing but the text.

    A text that is null or has no letter is ``und`` with a score of 0. Rows
    with null or repeated doc_ids each give a row; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                names, scores = shipped.value.predict(rows.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in a language the model knows, all columns unchanged.

    Texts that are null, have no letter or get no language a probability of at
    least ``min_score`` go.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                _, scores = shipped.value.predict(rows.column("text"))
                yield rows.filter(pa.array(scores >= min_score))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from training: its doc_id's checksum is divisible by five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
