"""Remove lines that nearly repeat another line, keeping one of each group.

Lines are compared after lower-casing and with single spaces.  Equal lines are
one from the start.  Whether others are alike is decided by edit distance over
their words, and lines meet for that on word pairs.  An edit breaks at most two
of a line's pairs, so of any 2 k + 1 pairs one outlives k edits.  If every line
takes its first pairs in one order that holds for all lines, two alike lines
have one of them in common: none are missed.  The order begins with the longest
pairs.  Long words are rare in any language, so that few other lines meet.

Where a common pair stands in two lines, and a map of words in their ids, rule
out most chance meetings before any text is read; neither test loses a link.
Where many lines met on one pair, each is compared with the one that documents
repeat most, which variants are often made from; those that resemble it are one
group already.  Only lines unlike it are then compared with others that they met, and only with those of other groups, so
thousands of variants of one line cost a comparison or two each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.clusters import connected_components
from jobsift.session import materialize

#: In shorter lines any edit changes more than alike lines may differ: they only
#: repeat exactly.
LEAST_WORDS = 5
#: Two alike lines are at most one edit apart for so many words of the longer one.
WORDS_PER_EDIT = 5
#: Bits of the order that tell how long a pair is.
LENGTH_BITS = 6
#: A key holds a pair's hash and, in so many bits each, how many words stand
#: before and after the pair.  Where the line repeats the pair or has more words,
#: the first value is the largest one, and the second counts all other words.
PLACE_BITS = 10
MOST_WORDS = (1 << PLACE_BITS) - 1
#: Lines that met on one pair are compared with each other up to this number,
#: and beyond it with the most repeated one before any other.
MOST_PAIRED = 16
#: Upper bits of a text's id in which each word flips one.  An edit of a word
#: changes two at most, which tells most lines apart without their texts.
MAP_BITS = 28
#: Words of different lines that a task holds before it passes their keys on.
HELD_WORDS = 100_000
#: Fields of a larger map, with 64 bits each.
MAP_PARTS = ["m0", "m1", "m2", "m3"]


def _lowered(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.lower("text").cast("binary"), F.xxhash64("text").alias("version"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line, text_hash) of every line that is not blank.

    ``version`` stands for the document's text: different rows may share an id."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, texts in _numbered_lines(batches):
            yield pa.RecordBatch.from_arrays([*places, pa.array(_hashed(texts)[2])], ["doc_id", "version", "line", "text_hash"])

    return _lowered(docs).mapInArrow(lines, "doc_id long, version long, line int, text_hash long")


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], list[list[bytes]]]]:
    """Places (doc_id, version, line) and words of the lines that are not blank."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            doc_ids, versions, numbers, texts = [], [], [], []
            for doc_id, text, version in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist(), strict=True):
                for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                    words = line.split()
                    if words:
                        doc_ids.append(doc_id)
                        versions.append(version)
                        numbers.append(number)
                        texts.append(words)
            yield [pa.array(doc_ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(numbers, pa.int32())], texts


def _hashed(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of words, word hashes and ids of lines given as their words.

    Lines too short for near copies have plain hashes for ids."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    words = np.fromiter((h for line in lines for h in map(xxhash.xxh3_64_intdigest, line)), np.uint64, sizes.sum())
    texts = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(line)) for line in lines), np.uint64, len(lines))
    bits = np.uint64(1) << (np.uint64(64 - MAP_BITS) + words % np.uint64(MAP_BITS))
    flips = np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes) if lines else texts
    return sizes, words, np.where(sizes < LEAST_WORDS, texts, flips | texts >> np.uint64(MAP_BITS)).view(np.int64)


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of different lines, their numbers of words, and the hashes of their
    word pairs with the order these are taken in, one line after the other."""
    def paired(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes, words, texts = _hashed(lines)
        pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)
        lengths = np.fromiter(map(len, chain.from_iterable(lines)), np.int64, len(words))
        short = (1 << LENGTH_BITS) - 1 - np.minimum(lengths[:-1] + lengths[1:], (1 << LENGTH_BITS) - 1)
        order = short.astype(np.uint64) << np.uint64(64 - LENGTH_BITS) | pairs >> np.uint64(LENGTH_BITS)
        across = np.cumsum(sizes)[:-1] - 1
        return texts, sizes, np.delete(pairs, across), np.delete(order, across)

    return map(paired, _different_lines(batches))


def _different_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[bytes]]]:
    """Words of the lines that may have near copies, many lines at a time."""
    lines: dict[bytes, list[bytes]] = {}
    held = 0
    for batch in batches:
        for text in batch.column(1):
            for line in (text.as_py() or b"").split(b"\n"):
                words = line.split()
                if len(words) >= LEAST_WORDS and line not in lines:
                    lines[line] = words
                    held += len(words)
                    if held >= HELD_WORDS:
                        yield list(lines.values())
                        lines, held = {}, 0
    if lines:
        yield list(lines.values())


def first_pairs(sizes: np.ndarray, pairs: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the different pairs that lines meet on, and how many each line has.

    The longer of two alike lines sets how many edits they may be apart.  If
    that is the other one, at least one edit adds a word and breaks one pair only."""
    takes = np.maximum(2 * (sizes // WORDS_PER_EDIT), 2 * ((sizes + 1) // WORDS_PER_EDIT) - 1) + 1
    starts = np.cumsum(sizes - 1) - (sizes - 1)
    before = np.arange(len(pairs)) - np.repeat(starts, sizes - 1)
    others = np.repeat(sizes, sizes - 1) - 2
    lines = np.repeat(np.arange(len(sizes)), sizes - 1)
    ranked = np.lexsort((order, lines))
    again = (order[ranked[1:]] == order[ranked[:-1]]) & (lines[1:] == lines[:-1])
    anywhere = np.empty(len(pairs), bool)
    anywhere[ranked] = np.append(again, False) | np.append(False, again)
    anywhere |= others >= MOST_WORDS
    places = np.where(anywhere, MOST_WORDS << PLACE_BITS | np.minimum(others, MOST_WORDS), before << PLACE_BITS | others - before)
    keys = pairs >> np.uint64(2 * PLACE_BITS) << np.uint64(2 * PLACE_BITS) | places.astype(np.uint64)
    taken = np.repeat(starts - np.cumsum(takes) + takes, takes) + np.arange(takes.sum())
    # Of a pair that a line repeats, one key is enough.
    new = np.append(True, ~again)[taken]
    return keys[ranked[taken[new]]], np.add.reduceat(new, np.cumsum(takes) - takes, dtype=np.int64)


def line_keys(docs: DataFrame) -> DataFrame:
    """(text_hash, key): what lines meet on; rows may repeat."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, sizes, pairs, order in _word_pairs(batches):
            keys, takes = first_pairs(sizes, pairs, order)
            hashes = np.repeat(texts, takes)
            for start in range(0, len(keys), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[start:start + 50_000]), pa.array(
                    keys[start:start + 50_000].view(np.int64))], ["text_hash", "key"])

    return _lowered(docs).mapInArrow(keyed, "text_hash long, key long")


def _contents(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(text_hash, content, map): lines, read at their first place, with two bytes
    for each word, so that edits of ``content`` are edits of words.  Each word
    flips a bit of ``map``, as in ids but of 256, which also tells long lines apart."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, texts in _numbered_lines(batches):
            sizes, words, _ = _hashed(texts)
            # Code points from 0x100 up to the surrogates.
            held = words % np.uint64(0xD000) + np.uint64(0x100)
            bits, part = np.uint64(1) << held % np.uint64(64), held // np.uint64(64) % np.uint64(len(MAP_PARTS))
            maps = [np.bitwise_xor.reduceat(np.where(part == i, bits, np.uint64(0)), np.cumsum(sizes) - sizes) if texts else bits
                    for i in range(len(MAP_PARTS))]
            offsets = np.append(0, 2 * np.cumsum(sizes)).astype(np.int32)
            content = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(held.astype(">u2").tobytes())])
            yield pa.RecordBatch.from_arrays([*places, content, pa.StructArray.from_arrays([m.view(np.int64) for m in maps], MAP_PARTS)], ["doc_id", "version", "line", "content", "map"])

    lines = _lowered(docs).mapInArrow(contents, "doc_id long, version long, line int, content binary, map struct<" + ", ".join(f"{m}: long" for m in MAP_PARTS) + ">")
    return (lines.join(places.select("text_hash", "first.*"), ["doc_id", "version", "line"])
            .select("text_hash", "content", "map").dropDuplicates(["text_hash"]))


def _alike_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct (a, b) pairs of text ids whose lines are alike.

    The content of each ``b`` goes to its ``a``, and that of ``a`` goes there once."""
    places = pairs.select("a", F.col("b").alias("text_hash")).unionByName(pairs.select("a", F.col("a").alias("text_hash")).distinct())
    held = texts.drop("map").join(places, "text_hash")
    own = Window.partitionBy("a").orderBy(F.col("text_hash") != F.col("a")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = held.withColumn("_a", F.first("content").over(own)).where("text_hash <> a")
    a, b = F.decode("_a", "UTF-16BE"), F.decode("content", "UTF-16BE")
    most = F.floor(F.greatest(F.length("_a"), F.length("content")) / (2 * WORDS_PER_EDIT)).cast("int")
    # With a bound, the distance is -1 beyond it.
    return met.where(F.call_function("levenshtein", a, b, most) >= 0).select("a", F.col("text_hash").alias("b"))


def _may_match(keys: np.ndarray, texts: np.ndarray, other_keys: np.ndarray, other_texts: np.ndarray) -> np.ndarray:
    """Whether lines that met may be alike: see ``MAY_MATCH``."""
    after, other_after = keys & MOST_WORDS, other_keys & MOST_WORDS
    before, other_before = keys >> PLACE_BITS & MOST_WORDS, other_keys >> PLACE_BITS & MOST_WORDS
    anywhere, other_anywhere = before == MOST_WORDS, other_before == MOST_WORDS
    others, all_others = np.where(anywhere, after, before + after), np.where(other_anywhere, other_after, other_before + other_after)
    edits = (np.maximum(others, all_others) + 2) // WORDS_PER_EDIT
    flips = np.bitwise_count((texts ^ other_texts).view(np.uint64) >> np.uint64(64 - MAP_BITS))
    moves = np.where(anywhere | other_anywhere, np.abs(others - all_others), np.abs(before - other_before) + np.abs(after - other_after))
    return (np.maximum(others, all_others) == MOST_WORDS) | (moves <= edits) & (flips <= 2 * edits)


#: Whether lines a and b may be alike, by where their common pair stands and by
#: the words in their ids.  Edits before the pair move its start and those after
#: it move its end, so both moves together are no more than the edits.
MAY_MATCH = f"""
    greatest(a_others, b_others) = {MOST_WORDS}
    or if(greatest(a_before, b_before) = {MOST_WORDS}, abs(a_others - b_others), abs(a_before - b_before) + abs(a_after - b_after))
        <= (greatest(a_others, b_others) + 2) div {WORDS_PER_EDIT}
    and bit_count(shiftrightunsigned(a ^ b, {64 - MAP_BITS})) <= 2 * ((greatest(a_others, b_others) + 2) div {WORDS_PER_EDIT})"""

#: Endings of the columns that tell where a line has its pair.
PLACE = ["", "_before", "_after", "_others"]

#: The same for lines whose larger maps and numbers of words are at hand.
MAPS_MAY_MATCH = f"""
    abs(a_words - b_words) <= greatest(a_words, b_words) div {WORDS_PER_EDIT}
    and {" + ".join(f"bit_count(a_map.{m} ^ b_map.{m})" for m in MAP_PARTS)} <= 2 * (greatest(a_words, b_words) div {WORDS_PER_EDIT})"""


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines (a, b) that may be alike, from rows sorted by key and text.

    Lines of a crowded pair come one by one, without a ``b``, as they are read."""
    keys = texts = np.empty(0, np.int64)
    crowd = None
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            texts = np.concatenate([texts, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        new = np.append(True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1]))
        keys, texts = keys[new], texts[new]
        pairs = keys >> 2 * PLACE_BITS
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        sizes = np.diff(starts, append=len(keys))
        crowded = np.repeat((sizes > MOST_PAIRED) | (pairs[starts] == crowd), sizes)
        # The last pair may go on in the next batch.
        done = len(keys) if batch is None or crowded[-1] else starts[-1]
        crowd = pairs[-1] if crowded[-1] else None
        alone = np.flatnonzero(crowded)
        yield pa.RecordBatch.from_arrays([pa.array(keys[alone]), pa.array(texts[alone]), pa.nulls(len(alone), pa.int64())], ["key", "a", "b"])
        left = np.flatnonzero(~crowded[:done])
        for step in range(1, MOST_PAIRED):
            left = left[left + step < done]
            left = left[pairs[left] == pairs[left + step]]
            if not len(left):
                break
            a, b = texts[left], texts[left + step]
            met = (a != b) & _may_match(keys[left], a, keys[left + step], b)
            yield pa.RecordBatch.from_arrays([pa.nulls(met.sum(), pa.int64()), pa.array(np.minimum(a, b)[met]),
                                              pa.array(np.maximum(a, b)[met])], ["key", "a", "b"])
        keys, texts = keys[done:], texts[done:]


def _crowded(met: DataFrame, line: str) -> DataFrame:
    """(pair, line, line_before, line_after, line_others) of lines that met on a crowded pair."""
    key = F.col("key")
    before, after = F.shiftright(key, PLACE_BITS).bitwiseAND(F.lit(MOST_WORDS)), key.bitwiseAND(F.lit(MOST_WORDS))
    return met.where("b is null").select(
        F.shiftright(key, 2 * PLACE_BITS).alias("pair"), F.col("a").alias(line), before.alias(f"{line}_before"), after.alias(f"{line}_after"),
        F.when(before == MOST_WORDS, after).otherwise(before + after).alias(f"{line}_others"))


def similar_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links (node, link) between the text hashes of alike lines.

    ``distinct`` holds (text_hash, first, copies) with the first place of each
    text in ``docs`` and how often it stands there."""
    met = materialize(line_keys(docs).select("key", "text_hash").repartition(F.shiftright("key", 2 * PLACE_BITS))
                      .sortWithinPartitions("key", "text_hash").mapInArrow(_meetings, "key long, a long, b long").distinct())
    texts = met.select(F.explode(F.array("a", "b")).alias("text_hash")).where("text_hash is not null").distinct()
    texts = materialize(_contents(docs, distinct.join(texts, "text_hash", "left_semi")))
    pair, place = Window.partitionBy("pair"), Window.partitionBy("pair", "b_before", "b_after")
    rarity = distinct.select(F.col("text_hash").alias("b"), (-F.col("copies")).alias("_rarity"))
    crowds = (_crowded(met, "b").join(rarity, "b").withColumn("_head", F.min(F.struct("_rarity", *(f"b{c}" for c in PLACE))).over(pair))
              .withColumn("_near", F.min(F.struct("_rarity", "b")).over(place)["b"]).where("b <> _head.b")
              .select("*", *(F.col(f"_head.b{c}").alias(f"a{c}") for c in PLACE)))
    # The most repeated line whose pair stands at the same place is likely a near copy.
    near = crowds.where("b <> _near").withColumns({"a": F.col("_near")} | {f"a{c}": F.col(f"b{c}") for c in PLACE[1:]})
    heads = crowds.unionByName(near).where(MAY_MATCH).select("a", "b")
    links = materialize(_alike_pairs(met.where("b is not null").select("a", "b").unionByName(heads).distinct(), texts))
    # What is like the head is one group with it; the rest may still be
    # like others that it met, outside the group that it is known to be in.
    unlike = crowds.join(links, ["a", "b"], "left_anti").select("pair", *(f"b{c}" for c in PLACE))
    if not unlike.isEmpty():
        groups = connected_components(_both_ways(links)).withColumnRenamed("node", "text_hash")
        known = materialize(texts.join(groups, "text_hash", "left").select(
            "text_hash", "map", (F.octet_length("content") / 2).cast("int").alias("words"), F.coalesce("component", "text_hash").alias("group")))
        a, b = (known.select(F.col("text_hash").alias(line), *(F.col(c).alias(f"{line}_{c}") for c in ("map", "words", "group"))) for line in "ab")
        late = materialize(unlike.join(b, "b").join(_crowded(met, "a").join(a, "a"), "pair")
                           .where(f"a_group <> b_group and ({MAY_MATCH}) and ({MAPS_MAY_MATCH})")
                           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = materialize(links.unionByName(_alike_pairs(late, texts)))
    return _both_ways(links)


def _both_ways(links: DataFrame) -> DataFrame:
    """(node, link) of linked lines a and b, each a node of the link b."""
    return (links.select(F.col("a").alias("node"), F.col("b").alias("link"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("link")).distinct()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, lines): numbers of the lines, from 0, that repeat another."""
    docs = docs.where("doc_id is not null")
    lines = materialize(hashed_lines(docs))
    place = F.struct("doc_id", "version", "line")
    distinct = materialize(lines.groupBy("text_hash").agg(F.min(place).alias("first"), F.count("*").alias("copies")))
    groups = connected_components(similar_lines(docs, distinct)).withColumnRenamed("node", "text_hash")
    kept = distinct.join(groups, "text_hash", "left").withColumn("component", F.coalesce("component", "text_hash"))
    firsts = kept.groupBy("component").agg(F.min("first").alias("keep"))
    keep = kept.join(firsts, "component").select("text_hash", "keep")
    return (lines.join(keep, "text_hash").where(place != F.col("keep"))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier one, exactly or nearly.

    Of each group of alike lines the one with the smallest doc_id and line
    stays.  Lines of fewer than five words go only if they repeat exactly, and
    blank lines stay.  A document whose lines all go keeps its row, with an
    empty text.  Rows without an id or text stay as they are.  Rows that share
    an id are told apart by their texts; those equal in both are one document."""
    repeated = repeated_lines(docs).select(F.struct(F.col("doc_id").alias("id"), "version", "lines").alias("_repeats"))
    # One struct, renamed until no column of the input has its name.
    name = "_repeats"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    repeated = repeated.withColumnRenamed("_repeats", name)
    found = repeated[name]
    left = F.filter(F.split(docs["text"], "\n", -1), lambda _, i: ~F.array_contains(found["lines"], i))
    text = F.when(found.isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    same = (docs["doc_id"] == found["id"]) & (F.xxhash64(docs["text"]) == found["version"])
    return docs.join(repeated, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
