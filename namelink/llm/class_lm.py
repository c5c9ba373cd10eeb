"""Score texts with a Brown class-based n-gram model.

The model says how likely a word's class follows the class before it, and how
likely the class emits the word:  P(w | v) = P(class(w) | class(v)) * P(w | class(w)).
Exchange clustering finds the classes: each word moves to the class where the class
bigrams explain the corpus best.

It starts on the driver with the most frequent words, each alone, and all others by
their endings.  Then the frequent words (the head) move one by one, by the classes
before and after them in the whole corpus.  Last, every other word of the corpus gets
the class that the words around it speak for.  Only words that the training corpus lacks
are judged by their ending.

Counts cover the whole training corpus and stay distributed.  The driver sees only
the bigrams of units and classes and the head of the words, all of fixed size; other
words are joined with their counts and classes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.common import saved, ship_package

END = b""  # the token that closes a text; no word is empty
ADD = 0.1  # added to every count
WORD_UNITS = 768
ENDING_UNITS = 256
UNITS = WORD_UNITS + ENDING_UNITS
BUCKET = 4_000  # words that a task moves at once
CHUNK = 500_000  # tokens that a row of the encoded corpus holds, but for a longer last text
REMEMBERED = 300_000  # words outside the head whose endings a task remembers


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end token."""
    return split((text or "").encode())


def split(text: bytes | None) -> list[bytes]:
    words = (text or b"").lower().split()
    words.append(END)
    return words


def texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def ending(word: bytes) -> int:
    """The unit of a word by its last letters."""
    return crc32(word.rstrip(b".,;:!?\"')")[-3:]) % ENDING_UNITS


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (binary), ``ending`` and ``n`` of all tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in texts(batch):
                found.update(split(text))
            words = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([ending(w) for w in words], pa.int32()), pa.array(list(found.values()), pa.int64())],
                names=["word", "ending", "n"],
            )

    parts = docs.select("text").mapInArrow(run, "word binary, ending int, n bigint")
    return parts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def exchange(bigrams: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each unit, by exchange clustering.

    A unit leaves its class and joins the one that raises the likelihood of the
    class bigrams most.  It ends after a round without moves, or ``rounds``.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    often = np.argsort(-bigrams.sum(0), kind="stable")
    label = np.zeros(len(bigrams), np.int64)
    label[often] = np.arange(len(bigrams)) % classes
    member = np.eye(classes)[label]
    pairs = member.T @ bigrams @ member
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for unit in often:
            own = bigrams[unit, unit]
            after = np.bincount(label, bigrams[unit], classes)
            before = np.bincount(label, bigrams[:, unit], classes)
            old = label[unit]
            after[old] -= own
            before[old] -= own
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= own
            rows = f(pairs + after) - f(pairs)
            columns = f(pairs.T + before) - f(pairs.T)
            both = pairs[diagonal, diagonal]
            gain = rows.sum(1) + columns.sum(1) - rows[diagonal, diagonal] - columns[diagonal, diagonal]
            gain += f(both + after + before + own) - f(both)
            follows, precedes = pairs.sum(1), pairs.sum(0)
            gain -= f(follows + after.sum() + own) - f(follows) + f(precedes + before.sum() + own) - f(precedes)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += own
            label[unit] = new
            moved += new != old
        if not moved:
            break
    return label


class Places(dict):
    """Word -> place in the head; other words -> -1 - ending."""

    def __init__(self, head_words: list[bytes]):
        super().__init__((w, k) for k, w in enumerate(head_words))
        self.full = len(self) + REMEMBERED

    def __missing__(self, word: bytes) -> int:
        unit = -1 - ending(word)
        if len(self) < self.full:
            self[word] = unit
        return unit


def encoded(docs: DataFrame, head_words: list[bytes]) -> DataFrame:
    """The corpus as ``ids``, places in the head or endings, and ``rare``, the words outside the head.

    A row runs through many texts and starts with the end token, the first of the head.
    """

    def row(parts: list[np.ndarray], rare: list[bytes]) -> pa.RecordBatch:
        ids = np.concatenate([np.zeros(1, np.int32), *parts])
        return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([b" ".join(rare)], pa.binary())], names=["ids", "rare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, parts, rare, size = Places(head_words), [], [], 0
        for batch in batches:
            for text in texts(batch):
                words = split(text)
                ids = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
                parts.append(ids)
                rare += [words[k] for k in np.nonzero(ids < 0)[0].tolist()]
                size += len(ids)
                if size >= CHUNK:
                    yield row(parts, rare)
                    parts, rare, size = [], [], 0
        if parts:
            yield row(parts, rare)

    return docs.select("text").mapInArrow(run, "ids binary, rare binary")


def bigrams(corpus: DataFrame, kind: np.ndarray, kinds: int, head_only: bool = False) -> np.ndarray:
    """How often each kind of words follows each other one.

    ``kind`` holds the kinds of the head's words, then those of the endings, the last ending first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(kinds * kinds, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_py(), np.int32)
                pairs = kind[ids[:-1]] * kinds + kind[ids[1:]]
                if head_only:
                    pairs = pairs[(ids[:-1] >= 0) & (ids[1:] >= 0)]
                seen += np.bincount(pairs, minlength=kinds * kinds)
        pair = np.nonzero(seen)[0]
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(seen[pair])], names=["pair", "n"])

    rows = corpus.select("ids").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(kinds * kinds)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(kinds, kinds)


def weights(pairs: np.ndarray) -> np.ndarray:
    """What a neighbour says for each class of a word: rows for the classes before it, then after it.

    Classes that have become empty stay so.
    """
    near, more = np.log(pairs + ADD), ADD * len(pairs)
    empty = np.where(pairs.sum(0) > 0, 0, 1e9)
    return np.vstack([near - np.log(pairs.sum(0) + more), near.T - np.log(pairs.sum(1) + more)]) - empty


def moved(corpus: DataFrame, kind: np.ndarray, head: int, pairs: np.ndarray) -> np.ndarray:
    """The classes of the ``head`` words after each has moved to its most likely class.

    A word does not count as evidence for the class that it is in.
    """
    classes = len(pairs)
    cells = 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(head * cells, np.uint32)
        for batch in batches:
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_py(), np.int32).astype(np.int64)
                v, w = ids[:-1], ids[1:]
                np.add.at(seen, (w * cells + kind[v])[w >= 0], np.uint32(1))
                np.add.at(seen, (v * cells + classes + kind[w])[v >= 0], np.uint32(1))
        found = np.nonzero(seen)[0]
        starts = np.searchsorted(found, np.arange(0, head, BUCKET) * cells)
        rows = [(k, x) for k, x in enumerate(np.split(found, starts[1:])) if len(x)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.int64()), pa.array([(x - k * BUCKET * cells).astype(np.uint32).tobytes() for k, x in rows], pa.binary()),
             pa.array([seen[x].tobytes() for _, x in rows], pa.binary())],
            names=["bucket", "cells", "n"],
        )

    def move(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        old = kind[bucket * BUCKET : min((bucket + 1) * BUCKET, head)]
        table = np.zeros(len(old) * cells)
        for found, n in zip(rows["cells"], rows["n"]):
            table[np.frombuffer(found, np.uint32)] += np.frombuffer(n, np.uint32)
        table = table.reshape(len(old), cells)
        gain = table @ weights(pairs)
        before, after = table[:, :classes], table[:, classes:]
        follows, precedes, n, m = pairs.sum(1), pairs.sum(0), before.sum(1), after.sum(1)
        more = ADD * classes
        own = (before * np.log(np.maximum(pairs.T[old] - before, 0) + ADD)).sum(1)
        own += (after * np.log(np.maximum(pairs[old] - after, 0) + ADD)).sum(1)
        own -= n * np.log(np.maximum(precedes[old] - n, 0) + more) + m * np.log(np.maximum(follows[old] - m, 0) + more)
        gain[np.arange(len(old)), old] = own + 1e-6
        return pd.DataFrame({"bucket": [bucket], "label": [gain.argmax(1).astype(np.int32).tobytes()]})

    counts = corpus.select("ids").mapInArrow(count, "bucket bigint, cells binary, n binary")
    labels = counts.groupBy("bucket").applyInPandas(move, "bucket bigint, label binary").toPandas().sort_values("bucket")
    return np.frombuffer(b"".join(labels["label"]), np.int32).astype(np.int64)


def rare_classes(corpus: DataFrame, kind: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``word``, ``class`` and ``cells`` of the words outside the head: the class that the classes around them speak for.

    A cell is the class before a word and, times ``classes``, the class after it; if the word after it
    is outside the head too, its class counts from ``classes`` on.
    """
    classes = len(pairs)
    speaks = weights(pairs)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rare in zip(batch["ids"], batch["rare"]):
                ids = np.append(np.frombuffer(ids.as_py(), np.int32), 0)
                at = np.nonzero(ids < 0)[0]
                if len(at):
                    words = pa.array(rare.as_py().split(b" "), pa.binary())
                    after = kind[ids[at + 1]] + np.where(ids[at + 1] < 0, classes, 0)
                    cells = kind[ids[at - 1]] + classes * after
                    yield pa.RecordBatch.from_arrays([words, pa.array(cells.astype(np.int32))], names=["word", "cell"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["cells"]
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            cell, n = (lists.flatten().field(k).to_numpy() for k in (0, 1))
            table = np.zeros((len(lists), 2 * classes))
            np.add.at(table, (rows, cell % classes), n)
            np.add.at(table, (rows, classes + cell // classes % classes), n)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array((table @ speaks).argmax(1).astype(np.int32)), lists], names=["word", "class", "cells"])

    cells = corpus.mapInArrow(near, "word binary, cell int").groupBy("word", "cell").agg(F.count("*").alias("n"))
    words = cells.groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
    return words.mapInArrow(choose, "word binary, class int, cells array<struct<cell int, n bigint>>")


def clustered(training: DataFrame, first: pa.Table, classes: int, rounds: int = 2) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The class of every word (``word``, ``class``), those of the head ``first``, and the class bigrams.

    The head moves in ``rounds`` rounds.
    """
    head = len(first)
    corpus = saved(encoded(training, first["word"].to_pylist()), "encoded-corpus")
    backwards = np.arange(UNITS - 1, WORD_UNITS - 1, -1)
    unit = np.where(np.arange(head) < WORD_UNITS, np.arange(head), WORD_UNITS + first["ending"].to_numpy())
    unit = np.concatenate([unit, backwards])
    kind = exchange(bigrams(corpus, unit, UNITS), classes)[unit]
    for _ in range(rounds):
        kind = np.concatenate([moved(corpus, kind, head, bigrams(corpus, kind, classes)), kind[head:]])
    rare = saved(rare_classes(corpus, kind, bigrams(corpus, kind, classes)), "rare-words")

    pairs = bigrams(corpus, kind, classes, head_only=True)
    around = rare.select("class", F.explode("cells").alias("x")).groupBy("class", "x.cell").agg(F.sum("x.n").alias("n"))
    around = around.toArrow()  # a row for each three classes at most
    c, cell, n = (around[k].to_numpy() for k in ("class", "cell", "n"))
    np.add.at(pairs, (cell % classes, c), n)
    known = cell < classes * classes
    np.add.at(pairs, (c[known], cell[known] // classes), n[known])
    heads = training.sparkSession.createDataFrame(pa.table({"word": first["word"].cast(pa.binary()), "class": kind[:head].astype(np.int32)}))
    return heads.union(rare.select("word", "class")), kind[:head], pairs


def scored(docs: DataFrame, training: DataFrame, classes: int = 48, head: int = 200_000) -> DataFrame:
    """Score every ``text`` of ``docs`` with a model of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts
    alone) and ``score`` (by the class model).  A null or empty text is its end
    token.  Repeated rows are scored each; other columns are ignored.
    ``head`` is the number of frequent words whose counts go to every task.
    """
    ship_package(docs.sparkSession)
    counts = saved(word_counts(training), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not v:
        counts = counts.withColumn("class", F.lit(0))
        head_words, head_counts, label, pairs = [], np.zeros(0), np.zeros(1, np.int64), np.zeros((classes, classes))
    else:
        first = counts.orderBy(F.octet_length("word") > 0, F.desc("n"), "word").limit(head).toArrow()
        head_words, head_counts = first["word"].to_pylist(), first["n"].to_numpy()
        labels, label, pairs = clustered(training, first, classes)
        counts = saved(counts.join(labels, "word"), "classed-words")
    kinds = np.zeros((ENDING_UNITS, classes))  # distinct words by ending and class
    for unit, c, words in counts.groupBy("ending", "class").count().collect():
        kinds[unit, c] = words
    guess = np.where(kinds.any(1), kinds.argmax(1), kinds.sum(0).argmax())  # for words not seen in training
    follows = np.log10((pairs + ADD) / (pairs.sum(1, keepdims=True) + ADD * classes))
    emits = -np.log10(pairs.sum(0) + ADD * (kinds.sum(0) + 1))
    step = follows + emits  # by class before and class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, log_counts = Places(head_words), np.log10(head_counts + ADD)
        for batch in batches:
            rows = []
            for text in texts(batch):
                words = split(text)
                ids = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
                odd = np.nonzero(ids < 0)[0]
                rare: dict[bytes, int] = {}
                number = np.array([rare.setdefault(words[k], len(rare)) for k in odd.tolist()], np.int32)
                units = np.zeros(len(rare), np.int32)
                units[number] = -1 - ids[odd]
                path = np.empty(len(ids) + 1, np.int32)
                path[0] = label[0]
                path[1:] = label[np.maximum(ids, 0)]
                path[1:][odd] = -1 - number
                whole = (path[:-1] >= 0) & (path[1:] >= 0)
                steps = float(step[path[:-1][whole], path[1:][whole]].sum())
                rows.append((
                    len(ids), len(ids) - len(odd), float(log_counts[ids[ids >= 0]].sum()), steps,
                    np.stack([path[:-1][~whole], path[1:][~whole]], axis=1).tobytes(),
                    list(rare), np.bincount(number, minlength=len(rare)), guess[units].astype(np.int32),
                ))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types))],
                names=["doc_id", "n_tokens", "n_known", "logs", "steps", "ends", "words", "times", "guess"],
            )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["steps"].to_numpy().copy()
            for k, (ends, found) in enumerate(zip(batch["ends"].to_pylist(), batch["found"].to_pylist())):
                if found:
                    ends, found = np.frombuffer(ends, np.int32).reshape(-1, 2), np.array(found)
                    ends = np.where(ends < 0, found[np.maximum(-1 - ends, 0)], ends)
                    steps[k] += step[ends[:, 0], ends[:, 1]].sum()
            names = ["doc_id", "n_tokens", "n_known", "logs"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(steps)], names=[*names, "steps"])

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, logs double, steps double"
    lists = ", ends binary, words array<binary>, times array<bigint>, guess array<int>"
    rows = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(run, schema + lists)
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "scored-heads")
    rare = rows.select("row", F.posexplode(F.arrays_zip("words", "times", "guess")).alias("place", "x"))
    rare = rare.select("row", "place", "x.*").join(counts.select(F.col("word").alias("words"), "n", "class"), "words", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADD)).alias("rare_logs"),
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("class", "guess").alias("class"))))["class"].alias("found"),
    )
    rows = rows.drop("words", "times", "guess").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("logs"), "steps", "ends", "found",
    )
    return rows.mapInArrow(finish, schema).select(
        "doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(n + ADD * (v + 1)))).alias("base_score"),
        (F.col("logs") + F.col("steps")).alias("score"),
    )
