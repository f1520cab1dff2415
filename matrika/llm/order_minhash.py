"""Fingerprints of whole texts that are sensitive to edits and to order.

Every byte k-mer of a text is numbered by its occurrence, so repeats count.
For each of ``parts`` random orders, the ``picked`` smallest numbered k-mers
are selected, put back into the order in which they stand in the text and
hashed together. Two texts agree in such a tuple if they share its k-mers in
the same order, which becomes rarer with every edit and every moved passage.
The orders are one random order of the hashed k-mers read from ``parts``
evenly spaced points, so one sort serves all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.llm.storage import read_table, stored
from matrika.llm.text_arrays import byte_run_hashes, mix, slices, text_bytes

_FIELDS = (
    "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary,"
    " edited_fingerprint binary, near_edited double, near_next double"
)


def fingerprints(texts: pa.Array, k: int = 8, parts: int = 128, picked: int = 2) -> np.ndarray:
    """One row of ``parts`` 16-bit values for each text, equal for equal texts.

    A text shorter than ``k`` bytes is one k-mer; an empty or null text has
    zeros. With fewer than ``picked`` k-mers, tuples repeat them.
    """
    data, ends = text_bytes(texts)
    starts = np.arange(len(data))
    kmers = byte_run_hashes(data, starts, np.minimum(starts + k, len(data)))
    table = np.zeros((len(ends) - 1, parts), np.uint16)
    points = np.arange(parts, dtype=np.uint64) * np.uint64(2**64 // parts)
    steps = np.arange(picked)[:, None]
    for row, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        count = end - start - k + 1
        if count <= 0:
            if end == start:
                continue
            count = 1
            own = byte_run_hashes(data[start:end], np.array([0]), np.array([end - start]))
        else:
            own = kmers[start : start + count]
        # A stable sort groups equal k-mers in text order.
        place = np.argsort(own, kind="stable")
        grouped = own[place]
        fresh = np.flatnonzero(np.append(True, grouped[1:] != grouped[:-1]))
        occurrence = np.arange(count) - np.repeat(fresh, np.diff(np.append(fresh, count)))
        ranks = mix(grouped + occurrence.astype(np.uint64))
        order = np.argsort(ranks)
        chosen = place[order[(np.searchsorted(ranks, points, sorter=order) + steps) % count]]
        signature = points
        for position in np.sort(chosen, axis=0):
            signature = mix(signature + own[position])
        table[row] = signature >> np.uint64(48)
    return table


def likeness(a: np.ndarray, b: np.ndarray, picked: int = 2) -> np.ndarray:
    """How alike fingerprints are, row by row: 0 to 1, and 1 for equal texts.

    A tuple is equal if all its ``picked`` k-mers are shared in order, so the
    root of the share of equal tuples estimates the share of k-mers in common.
    """
    return (a == b).mean(axis=1) ** (1 / picked)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(
    doc_ids: pa.Array, texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray
) -> list[pa.Array]:
    """The columns of ``_FIELDS`` for texts, those that follow, and the fingerprints of both."""
    edited = list(map(_edited, texts, following))
    changed = fingerprints(pa.array(edited, pa.string()))
    return [
        doc_ids,
        pa.array(list(map(len, texts)), pa.int64()),
        pa.array([hashlib.sha256(text.encode()).digest() for text in edited], pa.binary()),
        pa.array([row.tobytes() for row in own], pa.binary()),
        pa.array([row.tobytes() for row in changed], pa.binary()),
        pa.array(likeness(own, changed)),
        pa.array(likeness(own, after)),
    ]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited form, and how alike they are.

    The edited form has the last half of the characters (rounded down)
    replaced by as many from the start of the next document's text, or all of
    them if it has fewer. The next document is the one after in ascending
    order of doc_id, and after the last comes the first. Returns doc_id,
    n_chars, edited_sha256, fingerprint and edited_fingerprint (hexadecimal),
    near_edited and near_next.

    A null text counts as empty. Null doc_ids come first; rows with equal
    doc_ids follow one another in any order. Other columns are ignored. A
    single document follows itself; an empty table gives an empty result.

    Texts are sorted into ranges of doc_id and compared as they pass. Only the
    last text of each range needs one from another range, the first of the
    next; these few, two for each range, are compared afterwards.
    """
    names = [field.split()[0] for field in _FIELDS.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = None, None
        for batch in batches:
            for rows in slices(batch):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                own = fingerprints(rows.column("text"))
                doc_ids = rows.column("doc_id")
                if held is None:
                    first = texts[0]
                else:
                    doc_ids = pa.concat_arrays([held[0], doc_ids])
                    texts, own = [held[1], *texts], np.concatenate([held[2], own])
                columns = _compared(doc_ids[:-1], texts[:-1], texts[1:], own[:-1], own[1:])
                none = pa.nulls(len(texts) - 1, pa.string())
                parts = none.cast(pa.int32())
                yield pa.RecordBatch.from_arrays([*columns, parts, none, none], [*names, "part", "first", "last"])
                held = doc_ids[-1:], texts[-1], own[-1:], rows.column("part")[-1:]
        if held is not None:
            empty = [pa.nulls(1, kind) for kind in (pa.int64(), pa.binary(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [held[0], *empty, *[pa.nulls(1, pa.float64())] * 2, held[3], pa.array([first]), pa.array([held[1]])],
                [*names, "part", "first", "last"],
            )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "last"):
                own, after = fingerprints(rows.column("last")), fingerprints(rows.column("following"))
                texts, following = rows.column("last").to_pylist(), rows.column("following").to_pylist()
                columns = _compared(rows.column("doc_id"), texts, following, own, after)
                yield pa.RecordBatch.from_arrays(columns, names)

    passed = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(run, _FIELDS + ", part int, first string, last string"),
        "fingerprints",
    )
    ends = passed.where("last is not null")
    # Only the ranges' numbers are put in order in one task, never their texts.
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = ends.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(whole)).alias("next"))
    following = ends.select(F.col("part").alias("next"), F.col("first").alias("following"))
    edges = (
        ends.select("part", "doc_id", "last")
        .join(after, "part")
        .join(following, "next")
        .select("doc_id", "last", "following")
        .mapInArrow(finish, _FIELDS)
    )
    return passed.where("last is null").select(names).unionByName(edges).withColumns(
        {name: F.lower(F.hex(name)) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    )


def run_edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_likeness(read_table(spark, tables_dir, "documents"))
