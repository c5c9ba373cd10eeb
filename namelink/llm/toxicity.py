"""Toxicity scores from a small convolutional text classifier.

A word is the sum of hashed embeddings of itself and of its first letters, so
inflected forms share what they learn.  Filters over one, two and three words run
along the whole text, the largest answer of each is kept, and a linear layer makes
a score of them.  The network is trained with numpy on a bounded sample of
labelled documents; Spark then scores every text.

Languages differ in how far scores of clean and toxic texts lie apart, so each
has its own threshold, which the score puts at 0.5.  The language is told from
the function words in the text itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.common import ship_package

LETTERS = re.compile(r"[^\W\d_]+")
FUNCTION_WORDS = {
    "en": "the of and to in is that it for with",
    "de": "der die das und ist von den mit zu ein",
    "fr": "le la les et des est un une du dans",
    "es": "el los las y en que una por con del",
}
LANGUAGE_OF = {w: k + 1 for k, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}
WIDTHS = (1, 2, 3)
EMPTY = [-1] * max(WIDTHS)  # empty words before a text, so that no filter sees two texts
PIECE = 100_000  # words that run through the filters at once
BUCKETS = 1 << 20


def pieces(word: str) -> list[int]:
    """Buckets of a word and of its first four and six letters."""
    return [crc32(x.encode()) % BUCKETS for x in (word, word[:4] + "-", word[:6] + "-")]


@dataclass
class TextCnn:
    """The network: embedding rows by bucket, filters by width, and the output layer."""

    row: np.ndarray  # bucket -> embedding row; 0: not learnt, a zero vector
    embedding: np.ndarray
    filters: list[np.ndarray]  # (width, embedding, filter)
    bias: np.ndarray
    output: np.ndarray
    shift: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))
    words: dict[str, int] = field(default_factory=dict)
    rows: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self):
        return self.__dict__ | {"words": {}, "rows": []}

    def numbers(self, text: str | None) -> np.ndarray:
        """Places of the text's words in ``rows``, which lists the embedding rows of their pieces."""
        found, known = LETTERS.findall((text or "").lower()), self.words
        for word in set(found).difference(known):
            known[word] = len(self.rows)
            self.rows.append(self.row[pieces(word)])
        return np.fromiter(map(known.__getitem__, found), np.int64, len(found))

    def language(self, text: str | None) -> int:
        """Number of the language whose function words are the most frequent; 0 if there are none."""
        counts = Counter(map(LANGUAGE_OF.get, (text or "").lower().split()))
        counts.pop(None, None)
        return min(counts, key=lambda k: (-counts[k], k)) if counts else 0

    def answers(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest answer of each filter from each start to the next, and all answers."""
        all_answers = []
        for f in self.filters:
            y = x @ f[0]
            for k in range(1, len(f)):
                y[:-k] += x[k:] @ f[k]
            all_answers.append(y)
        return np.hstack([np.maximum.reduceat(y, starts, axis=0) for y in all_answers]), all_answers

    def logits(self, numbers: list[np.ndarray]) -> np.ndarray:
        """Raw scores of texts given as word numbers; long texts run in pieces.

        Filters at the end of a piece also see the words after it, so a text scores
        the same in one piece or several, and whatever texts stand around it.
        """
        best = np.zeros((len(numbers), len(self.bias)), np.float32)
        vectors = np.stack([*self.rows, np.zeros(3, np.int64)])
        held: list[tuple[int, np.ndarray]] = []

        def flush(after: np.ndarray) -> None:
            ids = np.concatenate([*(n for _, n in held), after, EMPTY]).astype(np.int64)
            used, place = np.unique(ids, return_inverse=True)
            starts = np.cumsum([0, *(len(n) for _, n in held)])
            top, _ = self.answers(self.embedding[vectors[used]].sum(1)[place], starts)
            np.maximum.at(best, [doc for doc, _ in held], top[:-1])
            held.clear()

        size = 0
        for doc, n in enumerate(numbers):
            n = np.concatenate([EMPTY, n]).astype(np.int64)
            for at in range(0, len(n), PIECE):
                held.append((doc, n[at : at + PIECE]))
                size += len(held[-1][1])
                if size >= PIECE:
                    flush(n[at + PIECE : at + PIECE + len(EMPTY)])
                    size = 0
        if held:
            flush(n[:0])
        return np.maximum(best + self.bias, 0) @ self.output + self.shift

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        if len(self.words) > 300_000:
            self.words.clear()
            self.rows.clear()
        threshold = self.thresholds[[self.language(t) for t in texts]]
        logit = self.logits([self.numbers(t) for t in texts]) - threshold
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(
    texts: list[str | None], toxic: np.ndarray, size: int = 12, filters: int = 6, epochs: int = 6,
    rate: float = 0.08, seed: int = 1,
) -> TextCnn:
    """Fit the network to labelled texts; every fifth one only sets the thresholds.

    Word pieces found in fewer than three texts are not learnt.  Without any text
    of a class, all scores are the share of toxic texts.
    """
    rng = np.random.default_rng(seed)
    found = Counter(b for t in texts for b in {p for w in set(LETTERS.findall((t or "").lower())) for p in pieces(w)})
    buckets = sorted(b for b, n in found.items() if n >= 3)
    row = np.zeros(BUCKETS, np.int32)
    row[buckets] = np.arange(1, len(buckets) + 1)
    embedding = rng.normal(0, 0.1, (len(buckets) + 1, size)).astype(np.float32)
    embedding[0] = 0
    total = filters * len(WIDTHS)
    net = TextCnn(
        row, embedding, [rng.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS],
        np.zeros(total, np.float32), rng.normal(0, 0.3, total).astype(np.float32),
    )
    if not len(texts) or toxic.all() or not toxic.any():
        net.output[:] = 0
        net.shift = float(np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 0.5)))
        return net
    numbers = [np.concatenate([EMPTY, net.numbers(t)]).astype(np.int64) for t in texts]
    vectors = np.stack([*net.rows, np.zeros(3, np.int64)])
    learn = np.nonzero(np.arange(len(texts)) % 5 > 0)[0] if len(texts) >= 50 else np.arange(len(texts))
    weight = np.where(toxic == 1, len(toxic) / 2 / toxic.sum(), len(toxic) / 2 / (1 - toxic).sum())
    params = [net.embedding, *net.filters, net.bias, net.output]
    squares = [np.full_like(p, 1e-6) for p in params]

    for _ in range(epochs):
        rng.shuffle(learn)
        for at in range(0, len(learn), 32):
            batch = learn[at : at + 32]
            ids = np.concatenate([numbers[k] for k in batch])
            starts = np.cumsum([0, *(len(numbers[k]) for k in batch)])[:-1]
            owner = np.repeat(np.arange(len(batch)), [len(numbers[k]) for k in batch])
            used, place = np.unique(ids, return_inverse=True)
            x = net.embedding[vectors[used]].sum(1)[place]
            top, answers = net.answers(x, starts)
            hidden = np.maximum(top + net.bias, 0)
            score = 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.shift, -30, 30)))
            error = ((score - toxic[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * net.output * (hidden > 0)
            grads = [np.zeros_like(p) for p in params[1:]]
            grads[-2][:], grads[-1][:] = back.sum(0), error @ hidden
            rows, slopes = [], []
            for k, (f, y) in enumerate(zip(net.filters, answers)):
                own = slice(k * filters, (k + 1) * filters)
                where, which = np.nonzero((y == top[owner, own]) & (y > 0))
                _, first = np.unique(owner[where] * filters + which, return_index=True)
                where, which = where[first], which[first]
                slope = back[:, own][owner[where], which]
                for d in range(len(f)):
                    inside = where + d < len(ids)
                    np.add.at(grads[k][d].T, which[inside], slope[inside, None] * x[where[inside] + d])
                    rows.append(vectors[ids[where[inside] + d]].ravel())
                    slopes.append(np.repeat(slope[inside, None] * f[d].T[which[inside]], 3, axis=0))
            touched, place = np.unique(np.concatenate(rows), return_inverse=True)
            grad = np.zeros((len(touched), size), np.float32)
            np.add.at(grad, place, np.concatenate(slopes))
            squares[0][touched] += grad**2
            net.embedding[touched] -= rate * grad / np.sqrt(squares[0][touched])
            net.embedding[0] = 0
            for p, g, s in zip(params[1:], grads, squares[1:]):
                s += g**2
                p -= rate * g / np.sqrt(s)
            net.shift -= rate * float(error.sum())

    check = np.nonzero(np.arange(len(texts)) % 5 == 0)[0] if len(texts) >= 50 else learn
    logit, language = net.logits([numbers[k][len(EMPTY) :] for k in check]), np.array([net.language(texts[k]) for k in check])
    overall = best_threshold(logit, toxic[check])
    for k in range(len(net.thresholds)):
        own = language == k
        enough = own.sum() >= 50 and 10 <= toxic[check][own].sum() < own.sum()
        net.thresholds[k] = best_threshold(logit[own], toxic[check][own]) if enough else overall
    return net


def best_threshold(logit: np.ndarray, toxic: np.ndarray, clean_weight: float = 5.0) -> float:
    """The middle of the gap where fewest texts fall on the wrong side; a clean text counts ``clean_weight`` times."""
    order = np.argsort(logit, kind="stable")
    logit, toxic = logit[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)])
    wrong = missed + clean_weight * np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    cuts = np.concatenate([[logit[0] - 1], (logit[1:] + logit[:-1]) / 2, [logit[-1] + 1]])
    return float(np.median(cuts[wrong == wrong.min()]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> TextCnn:
    """Train on labelled documents, at most ``per_class`` toxic and as many clean ones.

    They are the first in the order of a seeded hash of ``doc_id``.  ``labels`` has
    ``doc_id`` and ``toxic``; null labels are ignored, and of several the highest holds.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    by_hash = [F.xxhash64(F.lit(9), "doc_id"), F.col("doc_id")]
    chosen = [known.where(c).orderBy(*by_hash).limit(per_class) for c in ("toxic > 0", "toxic <= 0")]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow()
    order = np.argsort([crc32(str(d).encode()) for d in rows["doc_id"].to_pylist()], kind="stable")
    texts, toxic = rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(np.int64) > 0
    return train([texts[k] for k in order], toxic[order].astype(np.int64))


def scored(docs: DataFrame, net: TextCnn, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``toxicity``, the score of the whole ``text``.

    A null or empty text scores like any text without known words.
    """
    ship_package(docs.sparkSession)
    schema = docs.select(*keep).schema.add("toxicity", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.concatenate(
                [np.zeros(0), *(net.scores(batch["text"][k : k + 500].to_pylist()) for k in range(0, len(batch), 500))]
            )
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(score)], names=[*keep, "toxicity"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)
