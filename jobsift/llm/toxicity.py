"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark documents, not words.  Words of toxic documents are labelled
through the company they keep: a word, or the beginning of words, that toxic
documents use after many different words and clean documents hardly use at all
is toxic there.  Counting what stands before a word, and not only the documents
that hold it, keeps copies of one toxic document from making all its words toxic.

The field is trained on lines labelled that way.  In a document, most words
carry no feature; between those that do, a power of the transition matrix
stands for the gap, so forward and backward passes only visit marked words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import materialize

#: Bounds of what the model is fitted on: labelled documents (on average),
#: lines of each label, and characters of such a line (longer ones are cut).
TRAINING_DOCUMENTS, TRAINING_LINES, LINE_CHARACTERS = 20_000, 2_000, 600
#: Toxic uses that a feature needs for each clean one, and how many features may
#: pass by chance.
TOXIC_PER_CLEAN, CHANCE_FEATURES = 5, 0.01
#: Scores of words that a task remembers; each takes about 200 bytes.
REMEMBERED_WORDS = 200_000
#: Lengths of word beginnings that are features.
PREFIXES = (4, 5, 6)

_WORD = re.compile(r"[^\W_]+")


def _features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


@dataclass
class ChainField:
    """Weights of a field with two labels, clean and toxic; the clean label
    scores 0 at every word."""

    features: dict[str, int]
    weights: np.ndarray
    bias: float = -4.0
    moves: np.ndarray | float = 0.0


class Tagger:
    """Tags texts with a field, remembering the scores of words."""

    def __init__(self, model: ChainField):
        self.features, self.weights, self.bias = model.features, model.weights, model.bias
        self.step = np.exp(np.zeros((2, 2)) + model.moves)
        plain = self.step * np.array([1.0, math.exp(self.bias)])
        plain /= np.abs(np.linalg.eigvals(plain)).max()
        self.gap = lru_cache(maxsize=100_000)(lambda words: np.linalg.matrix_power(plain, words))
        self.memo: dict[str, float] = {}

    def word_score(self, token: str) -> float:
        """What a token adds for the toxic label; 0 without a feature."""
        if (score := self.memo.get(token)) is None:
            found = {self.features[f] for word in _WORD.findall(token) for f in _features(word) if f in self.features}
            score = float(sum(self.weights[f] for f in found))
            if len(self.memo) >= REMEMBERED_WORDS:
                self.memo.clear()
            self.memo[token] = score
        return score

    def marginals(self, places: list[int], scores: list[float], length: int) -> list[float]:
        """Probability of the toxic label at each marked place."""
        entry = [self.step @ np.diag([1.0, math.exp(min(self.bias + s, 500))]) for s in scores]
        forward, at = [], -1
        state = np.ones(2)
        for place, matrix in zip(places, entry, strict=True):
            state = state @ self.gap(place - at - 1) @ matrix
            state /= state.sum()
            forward.append(state)
            at = place
        backward, at = [], length
        ahead = np.ones(2)
        for place, matrix in zip(reversed(places), reversed(entry), strict=True):
            ahead = self.gap(at - place - 1) @ ahead
            ahead = ahead / ahead.sum()
            backward.append(ahead)
            ahead, at = matrix @ ahead, place
        both = [f * b for f, b in zip(forward, reversed(backward), strict=True)]
        return [float(b[1] / b.sum()) for b in both]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """A text's score, that of its most toxic word, and the character
        ranges of words that are toxic rather than not."""
        tokens = text.lower().split()
        scores = [self.memo.get(t) for t in tokens]
        if None in scores:
            scores = list(map(self.word_score, tokens))
        places = [i for i, s in enumerate(scores) if s]
        if not places:
            return 0.0, []
        found = self.marginals(places, [scores[i] for i in places], len(tokens))
        toxic = {i for i, p in zip(places, found, strict=True) if p >= 0.5}
        spans = [m.span() for i, m in enumerate(re.finditer(r"\S+", text)) if i in toxic] if toxic else []
        return max(found), spans


def _words(text: str) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _uses(rows: DataFrame) -> DataFrame:
    """(feature, word before it, document) of texts.

    A word and the one before it count once for each document.  Repeats go
    inside the document, so no row is shuffled for that."""
    words = rows.select("doc_id", _words("text").alias("words"))
    # Strings, as lists of structs would be searched one by one for repeats.
    said = F.array_distinct(F.transform("words", lambda w, i: F.concat(w, F.lit(" "), F.coalesce(F.get("words", i - 1), F.lit("")))))
    pairs = words.select("doc_id", F.explode(said).alias("pair")).select(
        "doc_id", F.substring_index("pair", " ", 1).alias("word"), F.substring_index("pair", " ", -1).alias("before")).where("word <> ''")
    features = F.array("word", *(F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES))
    return pairs.select("doc_id", F.explode(features).alias("feature"), "before").where("feature is not null")


def toxic_features(labelled: DataFrame) -> list[str]:
    """Words and word beginnings that set toxic documents apart.

    ``labelled`` holds (doc_id, text, toxic).  A feature's uses are the
    documents that hold it or the words that stand before it, whichever are
    fewer: neither copies of a document nor one long document make many.
    There must be too many for chance, given how common toxic documents are."""
    toxic = _uses(labelled.where("toxic = 1")).groupBy("feature").agg(
        F.least(F.countDistinct("before"), F.countDistinct("doc_id")).alias("uses"))
    sizes = {row.toxic: row.size for row in labelled.groupBy("toxic").agg(F.sum(F.length("text")).alias("size")).collect()}
    if not sizes.get(1):
        return []
    share = sizes[1] / sum(sizes.values())
    least = math.log(max(1, toxic.count()) / CHANCE_FEATURES) / -math.log(min(share, 0.5))
    toxic = toxic.where(F.col("uses") >= max(2.0, least))
    # Words of a bounded sample of documents: few enough to send everywhere, so
    # clean texts are not shuffled for them.
    clean = (_uses(labelled.where("toxic = 0")).join(F.broadcast(toxic.select("feature")), "feature", "left_semi")
             .groupBy("feature").agg(F.count("*").alias("clean")))
    apart = (toxic.join(clean, "feature", "left")
             .where(F.col("uses") >= TOXIC_PER_CLEAN * F.coalesce("clean", F.lit(0))).orderBy(F.desc("uses"), "feature"))
    return [row.feature for row in apart.collect()]


def fit_field(lines: list[tuple[str, int]], features: list[str], rounds: int = 40) -> ChainField:
    """Fit a field to (line, toxic) pairs by maximum likelihood.

    A word of a toxic line is labelled toxic if it has one of ``features``."""
    index = {f: i + 1 for i, f in enumerate(features)}
    rows = [[[index[f] for f in _features(w) if f in index] for w in _WORD.findall(line.lower())] for line, _ in lines]
    keep = [i for i, row in enumerate(rows) if row]
    weights = np.zeros(len(features) + 1)
    if not keep or not features:
        return ChainField({}, weights)
    size = max(len(rows[i]) for i in keep)
    marks = np.zeros((len(keep), size, 1 + len(PREFIXES)), np.int32)
    inside = np.zeros((len(keep), size), bool)
    truth = np.zeros((len(keep), size), np.int8)
    for n, i in enumerate(keep):
        inside[n, :len(rows[i])] = True
        for t, found in enumerate(rows[i]):
            marks[n, t, :len(found)] = found
            truth[n, t] = bool(found) and bool(lines[i][1])
    bias, moves = -4.0, np.zeros((2, 2))
    pairs_true = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & inside[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)])
    memory = [np.zeros(len(weights)), 0.0, np.zeros((2, 2))]
    for _ in range(rounds):
        emit = np.stack([np.ones_like(inside, float), np.exp(np.where(inside, bias + weights[marks].sum(2), 0.0))], 2)
        step = np.exp(moves)
        forward, ahead = np.empty_like(emit), np.ones_like(emit)
        state = emit[:, 0]
        for t in range(size):
            state = emit[:, t] * (state @ step if t else 1.0)
            state = forward[:, t] = state / state.sum(1, keepdims=True)
        for t in range(size - 2, -1, -1):
            back = (ahead[:, t + 1] * emit[:, t + 1]) @ step.T
            ahead[:, t] = np.where(inside[:, t + 1, None], back / back.sum(1, keepdims=True), 1.0)
        both = forward * ahead
        wrong = np.where(inside, truth - both[..., 1] / both.sum(2), 0.0)
        joint = forward[:, :-1, :, None] * step * (ahead * emit)[:, 1:, None, :]
        joint = joint / joint.sum((2, 3), keepdims=True) * inside[:, 1:, None, None]
        slope = [np.bincount(marks.ravel(), np.repeat(wrong, marks.shape[2]), len(weights)) - 0.05 * weights,
                 wrong.sum() - 0.05 * bias, pairs_true - joint.sum((0, 1)) - 0.05 * moves]
        # Adagrad: each weight has a pace of its own.
        memory = [m + s * s for m, s in zip(memory, slope, strict=True)]
        change = [0.7 * s / np.sqrt(m + 1e-9) for s, m in zip(slope, memory, strict=True)]
        weights, bias, moves = weights + change[0], bias + float(change[1]), moves + change[2]
        weights[0] = 0.0
    return ChainField(index, weights, bias, moves)


def _training_lines(text: str) -> Column:
    """The lines of a text, with long ones in pieces that end between words
    where they can."""
    piece = rf"\S(?:.{{0,{LINE_CHARACTERS - 2}}}\S)?(?!\S)|\S{{{LINE_CHARACTERS}}}"
    return F.flatten(F.transform(F.split(text, "\n"), lambda line: F.when(F.length(line) <= LINE_CHARACTERS, F.array(line))
                                 .otherwise(F.regexp_extract_all(line, F.lit(piece), F.lit(0)))))


def train_field(docs: DataFrame, labels: DataFrame) -> ChainField:
    """Fit a field to documents with labels (doc_id, toxic).

    A bounded sample by doc_id is used; rows without a label, id or text are
    not.  Without toxic examples every document scores 0."""
    known = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null").dropDuplicates(["doc_id"])
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sampled = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = materialize(docs.select("doc_id", "text").where("text is not null").join(sampled, "doc_id"))
    features = toxic_features(labelled)
    lines = labelled.select(F.explode(_training_lines("text")).alias("line"), "toxic").where("line <> ''").distinct()
    picked = [(row.line, row.toxic) for toxic in (0, 1) for row in
              lines.where(F.col("toxic") == toxic).orderBy(F.xxhash64("line"), "line").limit(TRAINING_LINES).collect()]
    return fit_field(picked, features)


@lru_cache(maxsize=2)
def _tagger(shared: Broadcast) -> Tagger:
    return Tagger(shared.value)


def tag_documents(docs: DataFrame, model: ChainField) -> DataFrame:
    """Score every document: (doc_id, score, spans).

    Spans are the (start, end) characters of toxic words.  Null, empty and
    wordless texts score 0; repeated rows are scored each."""
    tagged = toxicity_column(docs, model)(docs["text"])
    return docs.select("doc_id", tagged.alias("_tagged")).select("doc_id", "_tagged.score", "_tagged.spans")


def toxicity_column(docs: DataFrame, model: ChainField):
    """A column function from a text to its score and toxic spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start int, end int>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = _tagger(shared)
        for texts in batches:
            found = [tagger.tag(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in found],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["score", "spans"])

    return tag
