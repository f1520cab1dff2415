"""Groups of spelling variants: each rare word with the common one it is a letter away from.

Frequency-vector trie: a word is described by how often it has each letter. One
inserted letter is a surplus of one in some count, a deleted one a deficit, a
replaced one at most one of each. Words are arranged by successive counts, first
of whole groups of letters, then of single ones; a depth-first search follows a
word's own counts and leaves them once upwards and once downwards at most. The
words it ends at are verified letter by letter.

The branches of the first levels, the counts of letter groups, are spread over
the cluster. Every word visits the branches that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrika.llm.storage import stored
from matrika.llm.text_arrays import byte_run_hashes, slices, text_bytes

#: Letters whose counts tell branches apart: groups of about equal frequency; others belong to the last.
GROUPS = ("edpv", "tsl", "ancf", "oruwb")
#: Single letters in the order in which the search asks for them; all others are counted together.
LETTERS = "eaintrsoludcmghpbfvkwzyjxq"
#: Words that a branch may hold without being divided further.
LEAF = 128
#: Words that one task searches, about, visitors included.
SEARCHED = 1 << 17
#: Letters of a word that are compared all at once; longer words are compared one by one.
_WIDE = 40

_RANDOM = np.random.default_rng(13).integers(1, 1 << 62, len(GROUPS) + 1, dtype=np.int64).astype(np.uint64)
#: What the name of a branch changes by when one count grows, or one grows and an earlier one shrinks.
_MOVES = np.concatenate([[np.uint64(0)], _RANDOM, *[_RANDOM[a : a + 1] - _RANDOM[:a] for a in range(1, len(_RANDOM))]])


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text column with A-Z as a-z, start and stop of every longest run of letters, and its row.

    Letters are A-Z, a-z and U+00C0 to U+00FF, which UTF-8 writes as C3 and one more byte.
    """
    data, ends = text_bytes(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ((data >= 97) & (data <= 122)) | (data == 0xC3)
    inside[2:-1] |= data[:-1] == 0xC3
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    breaks = ends[:-1][ends[:-1] < len(data)]
    first[breaks] = inside[1:-1][breaks]
    before = breaks[breaks > 0] - 1
    last[before] = inside[1:-1][before]
    starts = np.flatnonzero(first)
    return data, starts, np.flatnonzero(last) + 1, np.searchsorted(ends, starts, "right") - 1


def count_words(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """word and n of all words of at least ``letters`` letters found ``least`` times in whole texts.

    Words are longest runs of letters, A-Z lower-cased. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                data, starts, stops, _ = letter_runs(rows.column("text"))
                second = np.concatenate([[0], np.cumsum(data == 0xC3)])
                long = stops - starts - (second[stops] - second[starts]) >= letters
                starts, stops = starts[long], stops[long]
                _, example, counts = np.unique(byte_run_hashes(data, starts, stops), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b].decode() for a, b in zip(starts[example].tolist(), stops[example].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts)], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


def letter_counts(words: list[str], groups: tuple[str, ...] = tuple(LETTERS)) -> np.ndarray:
    """How many letters of each group every word has, the last column counting all others."""
    table = np.full(256, len(groups), np.int64)
    for place, group in enumerate(groups):
        table[[ord(letter) for letter in group]] = place
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(words)), list(map(len, words)))
    size = len(groups) + 1
    return np.bincount(owner * size + table[np.minimum(codes, 255)], minlength=len(words) * size).reshape(-1, size).astype(np.int32)


def letter_marks(words: list[str]) -> np.ndarray:
    """The letter counts of every word as 64 bits, two for each letter.

    They are set from the letter's first and second occurrence on, so a surplus
    in any count shows as one bit too many.
    """
    counts = letter_counts(words)
    places = np.uint64(1) << np.arange(0, 2 * counts.shape[1], 2, dtype=np.uint64)
    return ((counts > 0) * places + (counts > 1) * (places << np.uint64(1))).sum(axis=1, dtype=np.uint64)


def _differ_by_one(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Whether rows of letters, padded with zeros, differ by exactly one insertion, deletion or replacement."""
    swap = a_size < b_size
    longer, shorter = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    other = longer != shorter
    first = np.where(other.any(axis=1), other.argmax(axis=1), a.shape[1])
    rest = np.arange(a.shape[1] - 1) >= first[:, None]
    shifted = ((longer[:, 1:] != shorter[:, :-1]) & rest).any(axis=1)
    gap = np.abs(a_size - b_size)
    return ((gap == 0) & (other.sum(axis=1) == 1)) | ((gap == 1) & ~shifted)


def _one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and a[same + 1 :] == b[same + (len(a) == len(b)) :]


def _search(home: np.ndarray, visitors: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (home word, visitor) whose counts are within the budget: a depth-first walk shared by all visitors.

    At the end of a path all counts are compared at once.
    """
    none = np.zeros(len(visitors), np.int64)
    stack = [(0, home, visitors, none, none)]
    while stack:
        level, words, guests, surplus, deficit = stack.pop()
        if len(words) <= LEAF or level > len(LETTERS):
            # In parts, so that many words and visitors with the same counts stay small in memory.
            step = max(1, (1 << 17) // len(words))
            for at in range(0, len(guests), step):
                own, theirs = marks[words][:, None], marks[guests[at : at + step]]
                near = (np.bitwise_count(own & ~theirs) <= 1) & (np.bitwise_count(theirs & ~own) <= 1)
                i, j = np.nonzero(near)
                yield words[i], guests[at + j]
            continue
        own, theirs = (np.bitwise_count(marks[rows] & np.uint64(3 << 2 * level)).astype(np.int64) for rows in (words, guests))
        for count in np.unique(own):
            step = count - theirs
            over, under = surplus + np.maximum(step, 0), deficit + np.maximum(-step, 0)
            reach = (over <= 1) & (under <= 1)
            if reach.any():
                stack.append((level + 1, words[own == count], guests[reach], over[reach], under[reach]))


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word at home in its branch and as a visitor to those that one edit can lead to."""
    for batch in batches:
        texts = batch.column("word").to_pylist()
        # Branches are named by a sum over their counts, so a step changes the name by a fixed number.
        own = (letter_counts(texts, GROUPS).astype(np.uint64) * _RANDOM).sum(axis=1, dtype=np.uint64)
        marks = pa.array(letter_marks(texts).view(np.int64))
        for place, move in enumerate(_MOVES):
            # One of two words visits the other: steps back are left to that one.
            yield pa.RecordBatch.from_arrays(
                [pa.array((own + move).view(np.int64)), pa.array(np.full(len(own), place == 0)), marks, batch.column("word"), batch.column("n")],
                ["branch", "home", "marks", "word", "n"],
            )


def _near_in_branches(group: pa.Table) -> pa.Table:
    """For every word of some branches, how many near words it has among those met there, and the best."""
    group = group.sort_by("branch")
    branch, home = group["branch"].to_numpy(), group["home"].to_numpy()
    first = np.flatnonzero(np.append(True, branch[1:] != branch[:-1]))
    # Nobody is at home in many of the branches that words could lead to.
    lived_in = np.repeat(np.logical_or.reduceat(home, first), np.diff(np.append(first, len(home))))
    group, branch, home = group.filter(pa.array(lived_in)), branch[lived_in], home[lived_in]
    texts, n, marks = group["word"].to_pylist(), group["n"].to_numpy(), group["marks"].to_numpy().view(np.uint64)
    lengths = np.array(list(map(len, texts)), np.int64)
    narrow = lengths <= _WIDE
    joined = "".join(texts if narrow.all() else [text for text in texts if len(text) <= _WIDE])
    wide_letters = not joined.isascii() and max(joined) > "ÿ"
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4") if wide_letters else np.frombuffer(joined.encode("latin-1"), np.uint8)
    letters = np.zeros((len(texts), _WIDE + 1), codes.dtype)
    letters[(np.arange(_WIDE + 1) < lengths[:, None]) & narrow[:, None]] = codes
    cuts = np.flatnonzero(np.diff(branch)) + 1
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        rows = np.arange(start, stop)
        mine = rows[home[start:stop]]
        for a, b in _search(mine, rows, marks):
            # Words at home meet twice.
            once = ~home[b] | (a < b)
            a, b = a[once], b[once]
            wide = (lengths[a] > _WIDE) | (lengths[b] > _WIDE)
            near = np.zeros(len(a), bool)
            near[~wide] = _differ_by_one(letters[a[~wide]], letters[b[~wide]], lengths[a[~wide]], lengths[b[~wide]])
            near[wide] = [_one_edit(texts[i], texts[j]) for i, j in zip(a[wide].tolist(), b[wide].tolist())]
            found_a.append(a[near])
            found_b.append(b[near])
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    # One row for each word: how many near words it has here, and the best of them.
    rank = pa.compute.rank(group["word"], tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((rank[other], -n[other], word))
    owners, first, near = np.unique(word[order], return_index=True, return_counts=True)
    best = other[order][first]
    column = group["word"].combine_chunks()
    return pa.table({"word": column.take(pa.array(owners)), "near": near, "best_n": n[best], "best": column.take(pa.array(best))})


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and the commonest near word (form, form_n) of every word that has one.

    ``words`` (word, n) holds each word once. Two words are near if they differ
    by one inserted, deleted or replaced letter. Of equally common near words
    the smallest counts.
    """
    visits = words.mapInArrow(_visits, "branch long, home boolean, marks long, word string, n long")
    tasks = max(1, round(words.count() * len(_MOVES) / SEARCHED))
    found = visits.groupBy(F.pmod(F.xxhash64("branch"), F.lit(tasks)).alias("task")).applyInArrow(
        _near_in_branches, "word string, near long, best_n long, best string"
    )
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("first")).select(
        "word", "n_near", F.col("first.best").alias("form"), (-F.col("first.less")).alias("form_n")
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where following ``forms`` (word, form) ends.

    Each turn doubles the steps that are known. Forms grow in frequency, so
    there are no circles and few turns.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(further, "root", "left").select("word", "next", "root"), "roots")
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return steps


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word of ``words`` (word, n) with the common word it is a variant of.

    form is its commonest near word if that is at least ``times`` as common,
    else NULL; root is the last word reached over forms, the word itself if it
    has none. Also n, n_near and form_n. Words are distinct; a NULL word is
    left out, and an empty table gives no rows.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    near = words.join(near_words(words), "word", "left").na.fill(0, ["n_near"])
    better = F.col("form_n") >= times * F.col("n")
    known = stored(near.withColumns({c: F.when(better, F.col(c)) for c in ("form", "form_n")}), "near_words")
    roots = _last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
