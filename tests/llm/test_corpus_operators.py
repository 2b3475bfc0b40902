"""Corpus operators against plain versions, on small tables with odd rows."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobsift.llm import chunk_reuse, fingerprints, languages, line_dedup, mixing, simhash_groups, text_quality
from jobsift.llm import token_counts, token_files, tokenizing, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, size string, component string, _key string"
PROSE = " ".join(f"word{i} walks by the river{i % 7}," for i in range(60))
# Invented texts: empty, blank, accents, marks, special strings, gaps, long.
TEXTS = [None, "", "  \n\t ", "It's 12.5% - isn't it?!  Yes.\n\nNo.", "Élan naïve. ﬁn, ǅ İstanbul ß.", "日本語 テキスト。",
         "a<|endoftext|>. b", "x" * 5000, "\x1cA\x00b　c  d", PROSE, PROSE, PROSE.replace("word30", "other"),
         "\n".join([PROSE, "Menu", PROSE]), "to be " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(file):
    definition = tokenizing.tokenizer_json(file)
    tokenizer, encoder = tokenizing.load_tokenizer(definition), chunk_reuse.ChunkEncoder(definition)
    decode = chunk_reuse.decoder_of(definition)
    for text in filter(None, TEXTS):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert b"".join(tokenizing.id_memo(definition).values_of(text)) == np.array(ids, encoder.kind).tobytes()
        assert decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)
        assert "".join(chunk_reuse.content_chunks(text)) == text


def test_token_counts(docs, empty):
    definition = tokenizing.tokenizer_json("word_bpe_49k.json")
    tokenizer = tokenizing.load_tokenizer(definition)
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(docs, definition, 100).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    assert token_counts.document_token_counts(empty, definition, 100).count() == 0


def test_token_files_hold_every_document(spark, docs, empty, tmp_path):
    definition = tokenizing.tokenizer_json("byte_bpe_50k.json")
    tokenizer, at = tokenizing.load_tokenizer(definition), 0
    token_files.write_token_files(docs, definition, 2, str(tmp_path / "all"))
    for row in token_files.read_token_files(spark, str(tmp_path / "all")).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    token_files.write_token_files(empty, definition, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in found]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, empty):
    got = {r.doc_id: r for r in simhash_groups.near_duplicate_groups(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == {i: _fingerprint(t) for i, t in enumerate(TEXTS)}
    assert got[1].component_id == got[2].component_id == 0 and got[10].component_id == 9
    assert simhash_groups.near_duplicate_groups(empty).count() == 0


def test_fingerprints_within_the_distance_are_linked(spark):
    """Random bits, each with variants at distances 1 to 4."""
    rng, bits = np.random.default_rng(3), set()
    for base in rng.integers(0, 1 << 63, 30):
        bits |= {int(base) ^ sum(1 << int(b) for b in rng.choice(62, n, replace=False)) for n in (0, 1, 2, 3, 4)}
    links = simhash_groups.linked_fingerprints(spark.createDataFrame([(b,) for b in bits], "fingerprint long"), 3)
    root = {b: b for b in bits}

    def top(b):
        return b if root[b] == b else top(root[b])

    for row in links.collect():
        assert (row.node ^ row.link).bit_count() <= 3
        root[top(row.node)] = top(row.link)
    for a in bits:
        assert all(top(a) == top(b) for b in bits if (a ^ b).bit_count() <= 3)


def test_majority_of_more_than_one_run():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 900).astype(np.uint64)
    want = [sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in part) > len(part)) for part in (hashes[:700], hashes[700:])]
    assert fingerprints.majority_bits(hashes, np.array([700, 200])).tolist() == want


def test_line_dedup_keeps_one_of_each_group(docs, empty):
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[9] == PROSE and got[10] == got[11] == "" and got[12] == "Menu"
    assert all(got[i] == TEXTS[i] for i in range(9))
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_dedup_needs_like_words_in_order(spark):
    words = [f"w{i}" for i in range(60)]
    changed = [w if i not in (7, 31) else "new" for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(f"v{i}" for i in range(60)))]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[3] == rows[2][1]
    pair = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    place = F.struct("doc_id", F.xxhash64("text").alias("version"), F.lit(0).alias("line"))
    texts = line_dedup._contents(table, table.select(F.col("doc_id").alias("text_hash"), place.alias("first")))
    assert [tuple(r) for r in line_dedup._alike_pairs(pair, texts).collect()] == [(1, 2)]


def test_line_dedup_removes_exact_copies_of_any_length(spark):
    rows = [(1, "Menu\n\n这是没有空格的一整段文字。\nRead more"), (2, "menu\n\n这是没有空格的一整段文字。\nRead less")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nRead less"}


def test_line_dedup_finds_every_alike_line(spark):
    # Invented lines of 5 to 44 words, each with a copy that has all the edits it may have.
    rng = np.random.default_rng(8)
    lines, copies = [], []
    for size in range(5, 45):
        for _ in range(5):
            words = [f"w{n}" for n in rng.integers(0, 3000, size)]
            lines.append(" ".join(words))
            for at in rng.choice(size, size // 5, replace=False):
                words[at] = f"new{rng.integers(0, 3000)}"
            copies.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(lines + copies)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert [got[i] for i in range(len(lines))] == lines
    assert [got[i] for i in range(len(lines), len(got))] == [""] * len(copies)


def test_long_lines_that_only_share_a_phrase_are_not_compared(spark, monkeypatch):
    # Invented lines: all hold one pair of long words, and two are near copies.
    rng = np.random.default_rng(5)
    lines = [[f"w{n}" for n in rng.integers(0, 9000, 60)] for _ in range(60)]
    lines[41] = [*lines[40][:-3], "other", "last", "words"]
    for words in lines:
        words[5:7] = ["internationalisation" * 2, "misunderstandings" * 2]
    compared, alike_pairs = [], line_dedup._alike_pairs
    monkeypatch.setattr(line_dedup, "_alike_pairs", lambda pairs, texts: compared.append(pairs.count()) or alike_pairs(pairs, texts))
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert [i for i, text in got.items() if not text] == [41]
    assert sum(compared) < 3 * len(lines)


def test_lines_meet_on_the_same_pairs_whatever_else_is_there(spark):
    line = "some words of this line stand in many other documents too"
    def keys(texts):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {tuple(r) for r in line_dedup.line_keys(table).collect()}
    others = [f"{n} other documents too and many other documents {n}" for n in range(200)]
    assert keys([line]) == keys([line, *others]) - keys(others)


def test_mix_meets_its_targets(spark, empty):
    # One source is far larger than the others, and one has no name.
    rows = [(i, "w " * (1 + i % 40), "big" if i % 3 else f"s{i % 4}" if i % 4 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(table).toPandas().merge(table.select("doc_id", "source").toPandas(), on="doc_id")
    by_source = got.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 40).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all() and (got["taken"] <= 2 * got["size"]).all()
    assert mixing.mixed_documents(table).count() == (got["taken"] // got["size"]).sum()
    assert mixing.mix_sources(empty).count() == 0


def test_quality_counts(docs, empty):
    got = {r.doc_id: r for r in text_quality.quality_report(docs, docs.where("doc_id = 9")).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 999 else set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines, got[i].n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
    assert got[9].base_failed and not got[13].kept
    assert text_quality.quality_report(empty, empty).count() == 0


def test_toxic_words_are_found_in_new_company(spark, docs, empty):
    # An invented insult, "zorgface", in every tenth invented document.
    rng = np.random.default_rng(5)
    texts = [[f"w{n}" for n in rng.integers(0, 400, 60)] for _ in range(600)]
    for i in range(0, 600, 10):
        texts[i][30] = "zorgface"
    table = spark.createDataFrame([(i, " ".join(t), int(i % 10 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train_field(table, table.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "you Zorgface, go"), (2, "w1 w2 w3"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.tag_documents(new, model).collect()}
    assert got[1].score >= 0.5 and [tuple(s) for s in got[1].spans] == [(4, 13)]
    assert all(got[i].score < 0.5 and not got[i].spans for i in (2, 3, 4))
    nothing = toxicity.train_field(empty, table.select("doc_id", "toxic").where("false"))
    assert {r.score for r in toxicity.tag_documents(docs, nothing).collect()} == {0.0}


def test_toxic_words_are_learnt_from_long_lines(spark):
    # The same invented insult, in invented documents of one line with about 900 characters.
    rng = np.random.default_rng(6)
    texts = [[f"w{n}" for n in rng.integers(0, 400, 200)] for _ in range(300)]
    for i in range(0, 300, 10):
        texts[i][150] = "zorgface"
    table = spark.createDataFrame([(i, " ".join(t), int(i % 10 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train_field(table, table.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "you Zorgface, go"), (2, "w1 w2 w3")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.tag_documents(new, model).collect()}
    assert got[1] >= 0.5 > got[2]
    row = spark.createDataFrame([("ab " * 500 + "\n" + "x" * 1300 + "\nshort ",)], "text string")
    pieces = row.select(toxicity._training_lines("text")).first()[0]
    assert " ".join(pieces[:3]).split() == ["ab"] * 500 and list(map(len, pieces[3:])) == [600, 600, 100, 6]


def test_languages_and_mixed_spans(spark, docs, empty):
    # Two invented languages with alphabets of their own, and one in Cyrillic.
    rng = np.random.default_rng(2)
    word = lambda letters: "".join(rng.choice(list(letters), 6))
    alphabets = {"aa": "abcdefgh", "bb": "mnopqrst", "cc": "бвгдежзи"}
    table = spark.createDataFrame([(i, " ".join(word(a) for _ in range(40)), lang) for i in range(30) for lang, a in alphabets.items()],
                                  "doc_id long, text string, lang string")
    model = languages.train_languages(table)
    mixed = " ".join([word("abcdefgh") for _ in range(20)] + [word("mnopqrst") for _ in range(10)])
    new = spark.createDataFrame([(1, mixed), (2, "вгд жзи"), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.label_languages(new, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "cc", "und", "und"]
    assert [tuple(s) for s in got[1].spans] == [(0, 20, "aa"), (20, 30, "bb")]
    assert {r.lang_pred for r in languages.label_languages(docs, languages.train_languages(empty)).collect()} == {"und"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 8)).astype(np.float32)
    vectors[:2000] = vectors[0]  # a third of all rows are one vector
    odd = [(6000, None), (6001, [0.0] * 8), (6002, [float("nan")] * 8), (6003, [None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 500 = 0")).toPandas()
    hits, exact = 0, vectors.astype(float)
    for query, found in got.groupby("query_id"):
        scores = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        scores[query] = np.inf
        want = np.lexsort((np.arange(6000), scores))[:10]
        hits += len(set(want) & set(found["vec_id"]))
        assert sorted(found["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 10 * 12 and set(got["query_id"]) == set(range(0, 6000, 500))
    assert vector_search.nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_nearest_vectors_of_a_table_of_copies(spark):
    # Five vectors; the first has two copies, so its own list cannot fill the answer.
    vectors = [[1.0, 0.0]] * 3 + [[float(2 + i % 4), 1.0] for i in range(6000)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, *range(3, 35, 4)]


def test_few_rows_are_measured_for_a_query():
    class Counted(np.ndarray):
        """Rows that remember how many of them were picked out."""
        picked = 0

        def __getitem__(self, at):
            Counted.picked += np.size(at) if isinstance(at, np.ndarray) else 0
            return np.asarray(super().__getitem__(at))

    rng = np.random.default_rng(5)
    rows, ids = rng.normal(size=(3000, 16)), rng.permutation(3000)
    rows[2000:2500] = rows[0]  # copies, whose order goes by their ids
    asked = rows[[0, 7, 2100, 2900]]
    got = list(vector_search.nearest_rows(rows.view(Counted), ids, asked, ids[[0, 7, 2100, 2900]], 10))
    for query, own, (near, scores) in zip(asked, ids[[0, 7, 2100, 2900]], got, strict=True):
        exact = np.sqrt(((rows - query) ** 2).sum(1))
        exact[ids == own] = np.inf
        want = np.lexsort((ids, exact))[:10]
        assert near.tolist() == want.tolist() and scores.tolist() == exact[want].tolist()
    assert Counted.picked < 1100  # the 501 copies for two queries, and a few rows for the others


def test_rows_too_large_to_square_are_still_found():
    rows = np.array([[1e200, 0.0], [1.0, 0.0], [-1e200, 1.0], [1e200, 2.0], [2.0, 0.0]])
    (near, scores), = vector_search.nearest_rows(rows, np.arange(5), rows[:1], np.array([0]), 2)
    assert near.tolist() == [3] and scores.tolist() == [2.0]


def test_vectors_walk_to_the_same_centroids_alone_and_together():
    rng = np.random.default_rng(6)
    graph, vectors = vector_search.CentroidGraph(rng.normal(size=(300, 4))), rng.normal(size=(900, 4))
    together = dict(graph.search(vectors, 1.2, 3))
    for row, vector in enumerate(vectors):
        distances = np.sqrt(((graph.centroids - vector) ** 2).sum(1))
        assert together[row].tolist() == dict(graph.search(vector[None], 1.2, 3))[0].tolist()
        assert (np.diff(distances[together[row]]) >= 0).all() and 1 <= len(together[row]) <= 3


def test_digests_of_round_trip(docs):
    definition = tokenizing.tokenizer_json("word_bpe_49k.json")
    tokenizer = tokenizing.load_tokenizer(definition)
    for row in chunk_reuse.encode_documents(docs, definition).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert hashlib.sha256(row.decoded.encode()).digest() == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).digest()
