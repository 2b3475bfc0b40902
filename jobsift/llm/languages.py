"""Languages of documents, mixed ones included.

The script of a word narrows the languages it can be in; letter trigrams score
it in each of those; the best path through a document pays a penalty for each
change of language.  The path gives spans, and the language with the most
letters is the document's.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds of what the model is fitted on: documents (on average), trigrams.
TRAINING_DOCUMENTS, MOST_TRIGRAMS = 20_000, 200_000
#: What a change of language costs, in natural-log units.
SWITCH_PENALTY = 12.0
#: A document without letters, or without text.
UNDETERMINED = "und"

#: First and last code points of scripts.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)], "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x9FFF)],
}
_LETTERS = re.compile(r"[^\W\d_]+")


def script_of(letter: str) -> str:
    code = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), "other")


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams by language, and each language's scripts."""

    languages: list[str]
    trigrams: dict[str, np.ndarray]
    unseen: np.ndarray
    scripts: dict[str, np.ndarray]


class SpanLabeller:
    """Labels texts with a model, remembering the scores of words."""

    def __init__(self, model: LanguageModel, penalty: float = SWITCH_PENALTY, limit: int = 1_000_000):
        self.model, self.penalty, self.limit = model, penalty, limit
        self.places: dict[str, int] = {}
        self.trigrams = {trigram: i + 1 for i, trigram in enumerate(model.trigrams)}
        self.scores = np.array([model.unseen, *model.trigrams.values()]).reshape(len(model.trigrams) + 1, len(model.languages))
        self.used = 0
        # The last column counts letters.
        self.rows = np.zeros((1024, len(model.languages) + 1), np.float32)

    def _score(self, token: str) -> np.ndarray:
        row, model = np.zeros(len(self.model.languages) + 1), self.model
        for word in _LETTERS.findall(token):
            row[-1] += len(word)
            if (barred := model.scripts.get(script_of(word[0]))) is not None:
                padded = f" {word} "
                found = [self.trigrams.get(padded[i:i + 3], 0) for i in range(len(word))]
                row[:-1] += barred + self.scores[found].sum(0)
        return row

    def _place(self, token: str) -> int:
        """The row of a token; marks after a word leave it with the word's."""
        if (place := self.places.get(token)) is None:
            word = token.rstrip(punctuation)
            if word != token:
                place = self._place(word)
            else:
                place, self.used = self.used, self.used + 1
                if place == len(self.rows):
                    self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
                self.rows[place] = self._score(token)
            self.places[token] = place
        return place

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path."""
        best = int(scores.sum(0).argmax())
        # No other language gains a change's cost on any stretch: stay.
        gain = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0.0)
        if (gain - low).max() <= self.penalty:
            return np.full(len(scores), best)
        total, came = scores[0].astype(np.float64), np.zeros(scores.shape, np.int16)
        stay = np.arange(scores.shape[1])
        for t in range(1, len(scores)):
            top = int(total.argmax())
            change = total[top] - self.penalty
            came[t] = np.where(total >= change, stay, top)
            total = np.maximum(total, change) + scores[t]
        labels = np.empty(len(scores), np.int64)
        labels[-1] = total.argmax()
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = came[t, labels[t]]
        return labels

    def label(self, text: str) -> tuple[str, float, list[tuple[int, int, str]]]:
        """The language of a text, its share of the letters, and spans of
        (first word, word after the last, language)."""
        tokens = text.lower().split()
        if len(self.places) >= self.limit:
            self.places.clear()
            self.used = 0
        places = list(map(self.places.get, tokens))
        if None in places:
            places = list(map(self._place, tokens))
        rows = self.rows[np.array(places, np.int64)]
        letters = rows[:, -1]
        if not letters.any() or not self.model.languages:
            return UNDETERMINED, 0.0, []
        labels = self.path(rows[:, :-1])
        shares = np.bincount(labels, letters, len(self.model.languages)) / letters.sum(dtype=np.float64)
        edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        names = self.model.languages
        return names[int(shares.argmax())], min(1.0, float(shares.max())), [
            (a, b, names[labels[a]]) for a, b in zip(edges, edges[1:], strict=False)]


def train_languages(docs: DataFrame) -> LanguageModel:
    """Count letter trigrams by ``lang`` over a bounded sample of ``docs``.

    Rows without text, language or id are not used."""
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null and doc_id is not null")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.select("lang").count()))
    sampled = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    words = (sampled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").count())
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    trigrams = (words.select("lang", "count", padded.alias("word"))
                .select("lang", "count", F.explode(F.transform(
                    F.sequence(F.lit(1), F.length("word") - 2), lambda i: F.substr("word", i, F.lit(3)))).alias("trigram"))
                .groupBy("lang", "trigram").agg(F.sum("count").alias("n"))
                .orderBy(F.desc("n"), "lang", "trigram").limit(MOST_TRIGRAMS).collect())
    languages = sorted({row.lang for row in trigrams})
    place = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for row in trigrams:
        counts[row.trigram][place[row.lang]] += row.n
        scripts[script_of(row.trigram.strip()[0])][place[row.lang]] += row.n
    total = sum(counts.values(), np.zeros(len(languages))) + 0.5 * len(counts)
    # A language is barred from scripts that hold under a hundredth of it.
    barred = {s: np.where(n >= 0.01 * total, 0.0, -50.0) for s, n in scripts.items() if (n >= 0.01 * total).any()}
    return LanguageModel(languages, {t: np.log((n + 0.5) / total) for t, n in counts.items()},
                         math.log(0.5) - np.log(total), barred)


@lru_cache(maxsize=2)
def _labeller(shared: Broadcast) -> SpanLabeller:
    return SpanLabeller(shared.value)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document: (doc_id, lang_pred, score, spans).

    ``score`` is the share of letters in that language; spans count words
    between white space.  Null texts and texts without a letter are ``und``
    with score 0.  Repeated rows are labelled each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    @F.arrow_udf("lang string, score double, spans array<struct<start int, end int, lang string>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = _labeller(shared)
        for texts in batches:
            found = [labeller.label(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([[{"start": a, "end": b, "lang": c} for a, b, c in f[2]] for f in found], pa.list_(span))],
                ["lang", "score", "spans"])

    return (docs.select("doc_id", label(docs["text"]).alias("_found"))
            .select("doc_id", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.spans"))
