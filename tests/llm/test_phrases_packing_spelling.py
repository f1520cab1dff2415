"""Phrases, packed sequences and spelling variants against plain re-computations on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from matrika.llm import byte_pair, packing, phrases, spelling, token_files

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORDS = "in the old town of the west they sell red tea and green tea under the old bridge".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: repeated phrases, odd white space and punctuation, empty, null and long ones."""
    pick = random.Random(9)
    found = [" ".join(pick.choices(WORDS, k=pick.randrange(60))) for _ in range(150)]
    found += ["Old town, old\ttown\x0bold  town. OLD TOWN!"] * 9 + ["one more thing"] * 30
    return [*found, "", None, "...", " \n", "é x" * 300, " ".join(WORDS) * 400]


def test_collocations_equal_plain_counts(spark, texts):
    rows = [(text, (None, "aa", "bb")[i % 3], i) for i, text in enumerate(texts)]
    found, words = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(piece)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    expected = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= 9 and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= counts[p[i : i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:40], 1):
            expected.append((lang, place, phrase.decode(), -a, left, right, words[lang], -score))
    table = spark.createDataFrame(rows, "text string, lang string, w1 int").repartition(3)
    assert sorted(map(tuple, phrases.collocations(table, 9, 40).collect())) == sorted(expected)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_phrases_end_with_the_last_text(spark):
    # One text in each part, so that each is the last of its rows; all are made up.
    table = spark.createDataFrame([("red tea house", "aa")] * 12, "text string, lang string").repartition(12)
    counts = phrases.phrase_counts(phrases.window_counts(table, 9), 9).collect()
    assert {" ".join(r.words) for r in counts if len(r.words) > 1} == {"red tea", "tea house", "red tea house"}
    assert {r.phrase: (r.a, r.l, r.r, r.n) for r in phrases.collocations(table, 9).collect()} == {"red tea house": (12, 12, 12, 36)}


def test_packed_documents_are_whole_and_tight(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no number", 1)], "doc_id long, text string, length int")
    got = packing.pack(packing.token_pieces(table, packing.WordTokenizer(path), 256), 256).collect()
    expected = Counter()
    for doc_id, text in [*enumerate(texts), (None, "no number")]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 256):
            part = ids[start : start + 256]
            expected[doc_id, start // 256, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = defaultdict(list)
    for row in got:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1


def test_two_pieces_replace_one_where_they_fit_better():
    # Greedy filling leaves 6 + 3; 2 + 2 in place of 3 fill the sequence.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert len(set(sequence)) == 2 and sorted(offset[sequence == sequence[0]]) == [0, 6, 8]
    assert packing.best_two_fit(np.zeros(0, np.int64), 10)[0].size == 0


def test_spelling_variants_equal_brute_force(spark):
    pick, words = random.Random(6), {"a" * 50: 5, "a" * 51: 11, "Ünïcödé": 3, "Ünïcöd": 8, "жизнь": 2, "жизни": 4}
    while len(words) < 700:
        words["".join(pick.choices("abeno", k=pick.randrange(5, 8)))] = int(3 / pick.random())

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
        return b in shorter if len(a) > len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1

    around = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in around.items() if found}
    form = {w: x for w, x in best.items() if words[x] >= 2 * words[w]}
    expected = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        expected.add((word, form.get(word), root, n, len(around[word]), words[form[word]] if word in form else None))
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long").repartition(3)
    assert set(map(tuple, spelling.spelling_variants(table).collect())) == expected
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark, texts):
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 5)
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(map(tuple, spelling.count_words(table).collect())) == {w: n for w, n in expected.items() if n >= 3}


def test_words_made_to_collide_get_their_own_ids():
    import tiktoken
    from tokenizers import Tokenizer

    # Words of a and b whose polynomial hashes modulo 2**64 are equal for every base.
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    pair = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_pair.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("t", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, ends = byte_pair.BytePairCodec(ranks).encode_column(pa.array(pair))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [reference.encode_ordinary(word) for word in pair]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids, ends = token_files.TokenizerFile(f"{folder}/byte_bpe_50k.json").encode_column(pa.array(pair))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [plain.encode(word, add_special_tokens=False).ids for word in pair]


def test_pipeline_goes_on_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    tables, ran = os.path.join(data_root, "sf0.001"), []

    def counted(name, stage):
        def run(*args):
            ran.append(name)
            return stage(*args)

        return name, run

    stages = [counted(*stage) for stage in corpus_pipeline.STAGES]

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixture", stopped)])
    with pytest.raises(RuntimeError, match="stopped for the test"):
        corpus_pipeline.run(spark, tables, str(tmp_path / "work"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    got = corpus_pipeline.run(spark, tables, str(tmp_path / "work")).collect()
    assert ran == [name for name, _ in stages]
    documents = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert 0 < len(got) == len({row.doc_id for row in got}) < documents and all(row.n_tokens == len(row.ids) for row in got)
