"""Groups of near-duplicate documents by MinHash sketches, banding and exact checks.

1. Every whole text becomes its set of word shingles, a sketch of that set
   whose coordinates are all filled, and one key for each band of the sketch.
2. Texts with equal sets form one class, so copies cost one row from here on.
3. Classes that share a band key are compared with one hub of that key, the
   class that shares keys with the most others. Candidates grow with the
   members of a key, not with their pairs.
4. The similarity of every candidate pair is computed on the full sets.
5. Members of a key whom these links leave in different components are
   compared with each other, in blocks of bounded size. Only sets that share
   one of their rarest shingles are, which misses no link (prefix filtering),
   so texts that merely share a template cost in proportion to their number.
6. Connected components of all confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.components import components
from matrika.llm.similarity_sketch import band_keys, sketches
from matrika.llm.storage import free_name, read_table, stored
from matrika.llm.text_arrays import mix, shingle_sets, slices

#: Elements of all sets of a key that are compared in one block; more are dealt to several.
BLOCK_ELEMENTS = 1 << 20

#: Rows that a comparison within one task expands at once.
_EXPANDED = 1 << 20


def _set_id(elements: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set of hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements ^ np.uint64(0x5BD1E995)))])
    return mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame, width: int, bins: int, bands: int) -> DataFrame:
    """doc_id, node (a fingerprint of the text's shingle set), n_shingles and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                elements, ends = shingle_sets(rows.column("text"), width)
                keys = band_keys(sketches(elements, ends, bins), bands)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1)
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(_set_id(elements, ends)), pa.array(np.diff(ends)), lists],
                    ["doc_id", "node", "n_shingles", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, node long, n_shingles long, bands array<long>"
    )


def shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """node and the full shingle set of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                elements, ends = shingle_sets(rows.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_set_id(elements, ends)),
                        pa.ListArray.from_arrays(ends.astype(np.int32), elements.view(np.int64)),
                    ],
                    ["node", "elements"],
                )

    return docs.select("text").mapInArrow(run, "node long, elements array<long>")


def key_members(classes: DataFrame) -> DataFrame:
    """key, node, n_shingles and hub for the members of every band key that classes share."""
    entries = classes.where("n_shingles > 0").select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(entries.join(shared, "key"), "band_members")
    reach = members.groupBy("node").agg(F.sum("members").alias("reach"))
    ranked = members.join(reach, "node").select("key", "node", "reach")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("reach", "node"))["node"].alias("hub"))
    return members.join(hubs, "key").select("key", "node", "n_shingles", "hub")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes to compare first: each member of a band key with the key's hub."""
    return (
        members.where("node != hub")
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        .distinct()
    )


def _expanded(starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs starts[i] to starts[i] + counts[i]: i and every place in its run, in pieces."""
    piece = np.cumsum(counts) // _EXPANDED
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(counts)]
    for first, last in zip(cuts, cuts[1:]):
        sizes = counts[first:last]
        owner = np.repeat(np.arange(first, last), sizes)
        yield owner, np.arange(len(owner)) + np.repeat(starts[first:last] - (np.cumsum(sizes) - sizes), sizes)


def similar_groups(elements: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Every two groups (g, h), g < h, with a set each whose similarity is ``percent`` / 100 or more.

    ``elements`` holds the sets one after another, ``sizes`` (above 0) ascending;
    ``groups`` numbers each set's group from 0.
    Each set is ordered from the rarest element to the most frequent one. The
    first element that two similar sets have in common then comes early in both:
    what stands before it is missing from the other set. So only sets that share
    an element of these prefixes are candidates, and these are counted in full.
    """
    sizes = sizes.astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, places, counts = np.unique(elements, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    # Sorted by set, then by rank: a set's elements from rare to frequent.
    keys = np.sort(owner * len(counts) + rank[places])
    ranks = keys - owner * len(counts)
    depth = np.arange(len(keys)) - ends[owner]
    often = np.sort(counts)[ranks] > 1
    # Common elements needed: percent of the larger set, and of the smaller one 2 * percent / (100 + percent).
    larger = often & (depth <= sizes[owner] - -(-percent * sizes[owner] // 100))
    smaller = often & (depth <= sizes[owner] - -(-2 * percent * sizes[owner] // (100 + percent)))
    main = groups[owner] == np.bincount(groups).argmax()
    found = np.zeros((0, 2), np.int64)
    # One side of every pair is outside the largest group.
    for probing, listed in ((larger, smaller & ~main), (larger & ~main, smaller & main)):
        probes, entries = np.flatnonzero(probing), np.flatnonzero(listed)
        entries = entries[np.argsort(ranks[entries], kind="stable")]
        first = np.searchsorted(ranks[entries], ranks[probes])
        meetings = np.searchsorted(ranks[entries], ranks[probes], "right") - first
        for probe, entry in _expanded(first, meetings):
            x, y = probes[probe], entries[entry]
            i, j = owner[x], owner[y]
            most = np.minimum(sizes[i] - depth[x], sizes[j] - depth[y])
            near = (j < i) & (groups[i] != groups[j])
            near &= (100 + percent) * most >= percent * (sizes[i] + sizes[j])
            pairs = np.unique(i[near] * len(sizes) + j[near])
            i, j = pairs // len(sizes), pairs % len(sizes)
            common = np.zeros(len(pairs), np.int64)
            for pair, place in _expanded(ends[j], sizes[j]):
                wanted = i[pair] * len(counts) + ranks[place]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                common += np.bincount(pair[keys[at] == wanted], minlength=len(pairs))
            similar = (100 + percent) * common >= percent * (sizes[i] + sizes[j])
            links = np.sort(np.stack([groups[i[similar]], groups[j[similar]]], axis=1), axis=1)
            found = np.unique(np.concatenate([found, links]), axis=0)
    return found


def links_across(members: DataFrame, grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Roots (a, b) of components that a link between members of one band key joins.

    ``grouped`` has the root of every node that has a link; others are their
    own. Hubs are left out, as they were compared with all members. The sets of a large key are dealt
    to blocks, and every two blocks meet in one task.
    """

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("n_shingles").combine_chunks()
        names, roots = np.unique(block["root"].to_numpy(), return_inverse=True)
        elements = block["elements"].combine_chunks().flatten().to_numpy()
        joined = similar_groups(elements, block["n_shingles"].to_numpy(), roots, percent)
        return pa.table({"a": names[joined[:, 0]], "b": names[joined[:, 1]]})

    rooted = (
        members.where("node != hub")
        .join(grouped, "node", "left")
        .select("key", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    )
    apart = (
        rooted.groupBy("key")
        .agg(F.min("root").alias("least"), F.max("root").alias("most"), F.sum("n_shingles").alias("elements"))
        .where("least != most")
        .select("key", F.ceil(F.col("elements") / BLOCK_ELEMENTS).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    return (
        rooted.join(apart, "key")
        .select("key", "node", "n_shingles", "root", F.explode(meetings).alias("meeting"))
        .join(sets, "node")
        .groupBy("key", "meeting.low", "meeting.high")
        .applyInArrow(run, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, bins: int = 128, bands: int = 32
) -> DataFrame:
    """The near-duplicate group of every document: doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of ``width``-word shingles (words as
    lower-cased runs between white space) have a Jaccard similarity of at
    least ``percent`` / 100. component_id is the smallest doc_id that can be
    reached over links, and kept says whether it is the document's own.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence. Null texts and texts without words have none and are linked with
    nothing, not with each other. Equal texts are always linked. Rows that
    repeat a doc_id each give a row; a null doc_id never names a group whose
    other rows have one. Other columns of ``docs`` are ignored. An empty table
    gives an empty result.

    With the default ``bins`` and ``bands``, a pair at a similarity of exactly
    0.8 shares no band key with a probability of 5 in 100 million.
    """
    sketched = stored(sketch_documents(docs, width, bins, bands), "sketches")
    classes = (
        sketched.where("n_shingles > 0")
        .groupBy("node", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("first_id"))
    )
    members = stored(key_members(classes), "key_members")
    pairs = stored(candidate_pairs(members), "candidates")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = classes.join(nodes, "node", "left_semi").select(F.col("first_id").alias("wanted_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi"
    )
    sets = stored(shingle_table(texts, width), "shingle_sets")
    common = F.size(F.array_intersect("elements_a", "elements_b"))
    union = F.size("elements_a") + F.size("elements_b") - common
    links = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("elements_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("elements_b")), "b")
        .where(100 * common >= percent * union)
        .select("a", "b")
    )
    linked = components(links)
    across = stored(links_across(members, linked, sets, percent), "links_across")
    if not across.isEmpty():
        linked = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(across))
    grouped = linked.join(classes.select("node", "first_id"), "node")
    groups = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    named = (
        classes.select("node", "first_id")
        .join(groups.select("node", "component_id"), "node", "left")
        .select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketched.drop("bands")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    Rows equal in doc_id and text count as one. Texts without words are no
    duplicates of each other. See :func:`near_duplicates`.
    """
    row = free_name(docs, "row_hash")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"), width, percent)
    staying = groups.where("kept").select(F.col("doc_id").alias(row)).distinct()
    return keyed.join(staying, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=2)
