"""Exact duplicates, collocations and the conversation trie against plain versions.

All texts and chat turns here are made up for the test."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm import line_dedup, simhash_groups
from jobsift.llm.conversation_trie import conversation_trie, turn_sequences
from jobsift.llm.exact_dedup import deduplicate
from jobsift.llm.fuse_filter import build_filter, may_contain
from jobsift.llm.line_dedup import drop_repeated_lines
from jobsift.llm.phrases import collocations, folded_pairs, phrase_counts, repeated_passages


@pytest.mark.parametrize("size", [0, 1, 2, 7, 500, 40_000])
def test_fuse_filter_passes_its_keys_and_few_others(size):
    numbers = np.random.default_rng(size)
    keys = np.unique(numbers.integers(0, 2**64, size, dtype=np.uint64))
    packed = build_filter(keys)
    assert may_contain(packed, keys).all()
    assert may_contain(packed, numbers.integers(0, 2**64, 50_000, dtype=np.uint64)).mean() < 0.006


def test_exact_duplicates(spark, tmp_path):
    draw = random.Random(4)
    texts = ["a b", "a  b", "a\n\tb", " a b", "a b ", "", None, " ", "\n\n", "A b", "a b", "é " * 9000]
    rows = [(n, draw.choice(texts), "x") for n in range(300)] + [(n, f"only {n}", "y") for n in range(300, 340)]
    rows += [(5000, "twice", "z"), (5000, "twice", "z"), (None, "a b", "z"), (None, "nameless", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    for batches in (1, 2, 3):
        got = deduplicate(docs, str(tmp_path / str(batches)), batches).collect()
        groups = defaultdict(list)
        for doc_id, text, _ in rows:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
        want = Counter()
        for text, ids in groups.items():
            keep = min((i for i in ids if i is not None), default=None)
            digest = hashlib.sha256(text.encode()).hexdigest()
            want.update((i, keep, len(ids), digest) for i in ids)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert deduplicate(docs, str(tmp_path / "none")).collect() == []
    assert collocations(docs).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(turn_sequences(turns)).collect() == []


def plain_collocations(rows, least, reported):
    counts, sizes = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        longer = {p: a for p, a in n.items() if a >= least and p.count(" ") == 2}
        kept = []
        for phrase, a in n.items():
            words = phrase.split(" ")
            if a < least or len(words) == 1 or any(2 * b >= a for p, b in longer.items() if len(words) == 2 and f" {phrase} " in f" {p} "):
                continue
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (n[x] * n[y]), k) for k, (x, y) in enumerate(cuts))
            kept.append((-score, -a, phrase.encode(), n[cuts[k][0]], n[cuts[k][1]]))
        found += [(lang, i + 1, p.decode(), -a, x, y, sizes[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(kept)[:reported])]
    return sorted(found)


def test_collocations(spark):
    draw = random.Random(2)
    words = ["Red", "kite", "kite", "over", "hill", "é", "Ä"]
    rows = [(n, draw.choice(["en", "und", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\r"])
                                                           for _ in range(draw.randrange(40)))) for n in range(120)]
    rows += [(n, "en", "we hold these five words dear. Amen") for n in range(12)] + [(1, "xx", None), (1, "xx", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    for least, reported in ((10, 2000), (2, 5)):
        got = sorted(map(tuple, collocations(docs, least, reported=reported).collect()))
        assert got == plain_collocations(rows, least, reported)
    assert ("en", "we hold these five words dear") in {tuple(r) for r in repeated_passages(folded_pairs(phrase_counts(docs))).collect()}


def plain_trie(conversations):
    nodes = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
    children = Counter(p[:-1] for p in nodes if p)
    leaves, saved = Counter(), Counter()
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(nodes[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return Counter((min(ids), len(p), min(nodes[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p], hashlib.sha256(
        ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(p)).encode()).hexdigest()) for p, ids in nodes.items())


def test_conversation_trie(spark):
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "yes", "go on", "no no no"]))
    long = [turn() for _ in range(70)]
    conversations = {n: [turn() for _ in range(draw.randrange(1, 5))] for n in range(-5, 150)}
    conversations |= {n: long[:draw.randrange(30, 71)] for n in range(150, 170)}
    # One conversation has many copies, more than a range of rows holds.
    conversations |= {n: long[:3] for n in range(200, 500)}
    rows = [(c, None if i == 0 and c % 2 else i, role, text or None) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sequences = turn_sequences(table)
    got = conversation_trie(sequences).collect()
    assert Counter(map(tuple, got)) == plain_trie(conversations)
    turnless = sequences.limit(0).unionByName(sequences.selectExpr("conv_id", "slice(turns, 1, 0) as turns").where("conv_id in (3, 4)"))
    assert [tuple(r)[:7] for r in conversation_trie(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0)]


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(0, "alpha", "x"), (1, "keep one\nalpha", "y"), (1, "keep two\nonly here", "z"), (2, "only here\nlast", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _repeats string")
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert got == [(0, "alpha", "x"), (1, "keep one", "y"), (1, "keep two\nonly here", "z"), (2, "last", None)]


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alike_lines_are_those_of_a_comparison_of_all_pairs(spark):
    # Invented lines: variants of a few, with words in common that crowd them on the same pairs.
    draw = random.Random(6)
    word = lambda: f"w{draw.randrange(400)}"
    bases = [[word() for _ in range(draw.choice([5, 9, 10, 14, 23, 300]))] for _ in range(8)]
    lines = []
    for n in range(220):
        line = list(draw.choice(bases))
        for _ in range(draw.randrange(0, len(line) // 4 + 1)):
            at = draw.randrange(len(line))
            line[at:at + draw.randrange(2)] = [word() for _ in range(draw.randrange(2))]
        lines.append(line + ["read", "more", "here"] * (n % 2))
    groups = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(i):
            if a == lines[j] or min(len(a), len(lines[j])) >= 5 and word_edits(a, lines[j]) <= max(len(a), len(lines[j])) // 5:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    first = {g: i for i, g in reversed(list(enumerate(groups)))}
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id for r in drop_repeated_lines(docs).collect() if r.text}
    assert got == set(first.values())


def test_a_pair_that_a_line_repeats_gives_one_key():
    sizes = np.array([9, 5])
    pairs = np.array([7, 8, 7, 8, 7, 8, 7, 8, 1, 2, 3, 4], np.uint64) << np.uint64(40)
    keys, takes = line_dedup.first_pairs(sizes, pairs, pairs)
    assert len(set(keys.tolist())) == len(keys) == takes.sum() and takes.tolist() == [1, 3]


def test_long_lines_that_share_one_pair_are_not_compared(spark, monkeypatch):
    # Invented lines of 400 words each, alike only in one pair of long words.
    pair = "extraordinarily incomprehensible"
    docs = spark.createDataFrame([(n, " ".join(pair if i == 10 * n else f"{n}x{i}" for i in range(400))) for n in range(40)],
                                 "doc_id long, text string")
    compared, alike = [], line_dedup._alike_pairs
    monkeypatch.setattr(line_dedup, "_alike_pairs", lambda pairs, texts: compared.append(pairs.count()) or alike(pairs, texts))
    assert {r.text for r in drop_repeated_lines(docs).collect()} == {r.text for r in docs.collect()}
    assert sum(compared) < 200


def test_few_fingerprints_without_a_neighbour_are_searched(spark):
    # Both halves of each pair differ in two bits, one more than in any near copy's better half.
    numbers = np.random.default_rng(5).integers(0, 1 << 62, 50)
    far = [int(n) ^ m for n in numbers for m in (0, 0b11 << 40 | 0b11)]
    near = [int(n) ^ m for n in numbers[:5] for m in (1 << 50, 1 << 50 | 0b111 << 8)]
    prints = spark.createDataFrame([(n,) for n in far + near], "fingerprint long")
    got = {r.fingerprint for r in simhash_groups._with_neighbours(prints, 3).collect()}
    assert got >= {*near, *far[:10:2]} and not got & set(far[10:])


def test_lines_are_passed_on_before_a_task_holds_many_words():
    texts = [b"\n".join(b"line %d of text %d here" % (i, n) for i in range(1000)) for n in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(texts)], ["doc_id", "text"])
    parts = list(line_dedup._different_lines(iter([batch])))
    assert sum(map(len, parts)) == 50_000
    assert max(sum(map(len, part)) for part in parts) <= 100_010
