"""Remove long passages that occur more than once in a corpus.

A byte goes if a string of ``window`` bytes that covers it also starts elsewhere.

1. Winnowing picks content-defined anchors: the lowest hash of a short string in
   each window.  Equal windows have equal anchors at equal places, so a stretch of
   windows whose anchor occurs once in the corpus needs no further look.
2. Stretches with a shared anchor meet in shards.  Equal stretches are one entry.
   Each shard sorts its suffixes by Larsson-Sadakane refinement, finds common
   prefixes of neighbours by Kasai's method, and marks the windows that repeat.
3. An anchor with more different stretches than fit is split over several shards,
   which are merged by binary search of each one's windows in the other's order.
4. Marked windows return to their documents, and their bytes are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.common import saved, ship_package

GRAM = 32  # bytes of an anchor's string
BLOCK = 1 << 17  # bytes that are hashed at once
SHARD = 4096  # stretches in a shard


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed 32-bit hash of the ``GRAM`` bytes from each place on."""
    h, width = data.astype(np.uint32) + np.uint32(1), 1
    factor = 0x9E3779B1
    while width < GRAM:
        h = h[:-width] * np.uint32(factor) + h[width:]
        factor = factor * factor % 2**32
        width *= 2
        h ^= h >> np.uint32(15)
    return h * np.uint32(0x85EBCA6B) ^ (h >> np.uint32(13))


def lowest(h: np.ndarray, width: int) -> np.ndarray:
    """For each place, the place of the first lowest hash among the ``width`` from it on."""
    key = (h.astype(np.uint64) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    have = 1
    while 2 * have <= width:
        key = np.minimum(key[:-have], key[have:])
        have *= 2
    if width > have:
        key = np.minimum(key[: len(key) - (width - have)], key[width - have :])
    return (key & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first start, number of starts, and the anchor's place."""
    starts, places = [], []
    n = len(data) - window + 1
    raw = np.frombuffer(data, np.uint8)
    for at in range(0, n, BLOCK):
        end = min(n, at + BLOCK)
        place = lowest(gram_hashes(raw[at : end + window - 1]), window - GRAM + 1) + at
        new = np.nonzero(np.diff(place, prepend=-1))[0]
        starts.append(new + at)
        places.append(place[new])
    start, place = np.concatenate(starts), np.concatenate(places)
    keep = np.diff(place, prepend=-1) != 0
    start, place = start[keep], place[keep]
    return start, np.diff(start, append=n), place


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the end."""
    word = np.pad(data, (0, 8)).astype(np.uint64)
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    return word[: len(data)]


def sorted_suffixes(word: np.ndarray) -> np.ndarray:
    """Places in the order of the bytes from each one to the end.

    Larsson-Sadakane refinement: places stand in groups that agree in their first
    ``h`` bytes; the rank ``h`` places on splits every group of more than one and
    doubles ``h``.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    key, rank, h = word[order], np.zeros(n + 1, np.int64), 8
    slot = np.arange(n)  # places in ``order`` that are not settled
    while len(slot):
        new = np.ones(len(slot), bool)
        new[1:] = key[1:] != key[:-1]
        rank[order[slot]] = np.maximum.accumulate(np.where(new, slot, 0)) + 1  # 0 stands for places behind the end
        slot = slot[~(new & np.append(new[1:], True))]
        place = order[slot]
        key = rank[place] * (n + 1) + rank[np.minimum(place + h, n)]
        by_key = np.argsort(key, kind="stable")
        order[slot], key = place[by_key], key[by_key]
        h *= 2
    return order


def common_prefixes(word: np.ndarray, place: np.ndarray, before: np.ndarray, first: np.ndarray, count: np.ndarray, most: int) -> np.ndarray:
    """Kasai's method: how many bytes each place shares with ``before``, its neighbour in suffix order.

    Going one place on loses one shared byte at most.  The stretches (``first``
    place, ``count`` of places) advance side by side.  Where the neighbour's next
    place is not in the order, counting begins anew.  Values stop near ``most``.
    """
    shared = np.zeros(len(word) + 1, np.int64)
    ordered = np.zeros(len(word) + 1, bool)
    ordered[place] = True
    for step in range(count.max(initial=0)):
        now = first[count > step] + step
        other = before[now]
        if step:
            last = before[now - 1]
            carry = (last >= 0) & ordered[last + 1]
            shared[now] = np.where(carry, np.maximum(shared[now - 1] - 1, 0), 0)
        now, other = now[other >= 0], other[other >= 0]
        while len(now):
            far = shared[now]
            i, j = now + far, other + far
            inside = (far < most) & (np.maximum(i, j) < len(word))
            now, other, i, j = now[inside], other[inside], i[inside], j[inside]
            differ = word[i] ^ word[j]
            same = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
            shared[now] += same
            now, other = now[same == 8], other[same == 8]
    return shared[:-1]


def found_in(word: np.ndarray, order: np.ndarray, places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of the windows at ``places`` among those at ``order``, which is sorted: equal pairs."""
    steps = [*range(0, window - 7, 8), window - 8]
    found = [(places[:0], places[:0])]
    for at in range(0, len(places) if len(order) else 0, 1 << 14):
        some = places[at : at + (1 << 14)]
        wanted = np.stack([word[some + k] for k in steps], axis=1)
        low, high = np.zeros(len(some), np.int64), np.full(len(some), len(order))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            seen = np.stack([word[order[middle] + k] for k in steps], axis=1)
            where = np.argmax(seen != wanted, axis=1)[:, None]
            less = (np.take_along_axis(seen, where, 1) < np.take_along_axis(wanted, where, 1))[:, 0]
            go = low < high
            low, high = np.where(go & less, middle + 1, low), np.where(go & ~less, middle, high)
        near = order[np.minimum(low, len(order) - 1)]
        equal = (np.stack([word[near + k] for k in steps], axis=1) == wanted).all(1)
        found.append((some[equal], near[equal]))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_starts(data: list[bytes], count: np.ndarray, tile: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the stretches ``data`` occur twice: a flag for every byte, and each stretch's first place.

    The first ``count`` places of a stretch start windows.  With two tiles, only
    windows found in both are looked for.
    """
    raw = np.frombuffer(b"".join(data), np.uint8)
    first = np.cumsum([0, *map(len, data)])[:-1]
    word = words_at(raw)
    starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    repeated = np.zeros(len(raw), bool)
    if (tile == tile[0]).all():
        is_start = np.zeros(len(raw), bool)
        is_start[starts] = True
        order = sorted_suffixes(word)
        order = order[is_start[order]]
        before = np.full(len(raw) + 1, -1)
        before[order[1:]] = order[:-1]
        again = order[common_prefixes(word, order, before, first, count, window)[order] >= window]
        repeated[again] = repeated[before[again]] = True
    else:
        side = np.repeat(tile == tile[0], count)
        own = np.zeros(len(raw), bool)
        own[starts[side]] = True
        order = sorted_suffixes(word)
        for places in found_in(word, order[own[order]], starts[~side], window):
            repeated[places] = True
    return repeated, first


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Where repeated windows start: ``key`` and ``size`` of a text, and ``runs`` of (``start``, ``n``, ``kind``).

    Kind 0 is a stretch with a shared anchor; kind 1 takes one back that has no
    equal; kind 2 is a run of repeated windows found by the suffix arrays.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), F.octet_length("text").alias("size"), "text").where(F.col("size") >= window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest as digest

        for batch in batches:
            for key, size, text in zip(batch["key"].to_pylist(), batch["size"].to_pylist(), batch["text"], strict=True):
                data = memoryview(text.as_buffer())
                start, n, place = stretches(data, window)
                ends = (start + n + window - 1).tolist()
                anchor = np.fromiter((digest(data[p : p + GRAM]) for p in place.tolist()), np.uint64, len(start))
                whole = np.fromiter((digest(data[a:b]) for a, b in zip(start.tolist(), ends)), np.uint64, len(start))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(np.full(len(start), key)),
                        pa.array(np.full(len(start), size, np.int32)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                    ],
                    names=["anchor", "whole", "key", "size", "start", "n"],
                )

    found = saved(texts.mapInArrow(cut, "anchor bigint, whole bigint, key bigint, size int, start int, n int"), "stretches")
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = saved(shared, "shared-anchors")  # between the count and the join, so that Spark can split a hot anchor
    shared = saved(found.join(shared, "anchor"), "shared-stretches")

    kinds = shared.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("key", "size", "start", "n")).alias("one"))
    kinds = saved(kinds.select("anchor", "whole", "copies", "one.*"), "distinct-stretches")
    many = saved(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed-anchors")
    mixed = saved(kinds.join(many, "anchor"), "mixed-stretches")
    shards = mixed.count() // SHARD + 1

    tiles = F.expr(f"(kinds + {SHARD - 1}) div {SHARD}")
    mixed = mixed.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("whole"), "tiles"))
    mixed = mixed.withColumn("shard", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(F.col("anchor")))
    text = F.col("text").cast("binary")
    once = texts.groupBy("key", "size").agg(F.first("text").alias("text"))  # copies of a text would multiply the stretches
    data = mixed.join(once, ["key", "size"]).withColumn("data", F.substring(text, F.col("start") + 1, F.col("n") + window - 1))
    data = data.drop("text").dropDuplicates(["anchor", "whole"]).withColumn("with", F.explode(F.expr("sequence(0, tiles - 1)")))
    data = data.withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        if group["low"].iloc[0] != group["high"].iloc[0] and group["tile"].nunique() == 1:
            return group[["key", "size", "start", "n"]][:0]
        n = group["n"].to_numpy(np.int64)
        repeated, first = repeated_starts(group["data"].tolist(), n, group["tile"].to_numpy(), window)
        edge = np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8))
        begin, end = np.nonzero(edge == 1)[0], np.nonzero(edge == -1)[0]
        own = np.searchsorted(first, begin, side="right") - 1
        rows = group[["key", "size", "start"]].iloc[own]
        rows = rows.assign(start=rows["start"] + begin - first[own], n=end - begin)
        return rows[group["copies"].to_numpy()[own] == 1]

    columns = ["shard", "low", "high", "tile", "key", "size", "start", "n", "copies", "data"]
    again = data.select(columns).groupBy("shard", "low", "high").applyInPandas(search, "key bigint, size int, start int, n int")
    again = saved(again, "repeated-runs")
    runs = [
        df.select("key", "size", F.struct("start", "n", F.lit(kind).alias("kind")).alias("run"))
        for kind, df in enumerate([shared, mixed.where("copies = 1"), again])
    ]
    return runs[0].union(runs[1]).union(runs[2]).groupBy("key", "size").agg(F.collect_set("run").alias("runs"))


def removed_spans(runs: list[dict], window: int) -> list[tuple[int, int]]:
    """Maximal spans of bytes that the repeated windows in ``runs`` cover."""
    single = {(r["start"], r["n"]) for r in runs if r["kind"] == 1}
    kept = sorted((r["start"], r["start"] + r["n"] + window - 1) for r in runs if r["kind"] == 2 or (r["kind"] == 0 and (r["start"], r["n"]) not in single))
    spans: list[tuple[int, int]] = []
    for a, b in kept:
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return spans


def whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` of UTF-8 text, widened to the ends of the characters that they divide."""
    wide: list[tuple[int, int]] = []
    for a, b in spans:
        while 0 < a < len(data) and data[a] & 0xC0 == 0x80:
            a -= 1
        while b < len(data) and data[b] & 0xC0 == 0x80:
            b += 1
        if wide and a <= wide[-1][1]:
            wide[-1] = (wide[-1][0], b)
        else:
            wide.append((a, b))
    return wide


def without_repeats(docs: DataFrame, window: int = 200, characters: bool = False) -> DataFrame:
    """Add ``spans`` and ``kept`` to every row of ``docs``.

    ``spans`` lists the removed byte ranges (``begin``, ``end``) of the UTF-8
    text, ``kept`` holds the other bytes.  A null text counts as empty.  Texts
    shorter than ``window`` stay whole; rows that repeat a text of ``window``
    bytes or more lose all of it.  With ``characters``, characters that a span divides
    are removed whole, so ``kept`` stays UTF-8.  Columns named ``spans`` and ``kept`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("spans", "kept")
    runs = saved(repeated_windows(docs, window), "runs-of-texts")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"), F.octet_length("text").alias("size"))
    rows = keyed.join(runs, ["key", "size"], "left").select("doc", "runs")
    names = docs.columns
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, kept, columns = [], [], batch["doc"].flatten()
            for text, found in zip(columns[names.index("text")], batch["runs"], strict=True):
                data = b"" if text.as_py() is None else text.as_buffer().to_pybytes()
                spans = removed_spans(found.as_py() or [], window)
                if characters:
                    spans = whole_characters(data, spans)
                cuts.append([{"begin": a, "end": b} for a, b in spans])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cuts, span), pa.array(kept, pa.binary())], names=[*names, "spans", "kept"])

    schema = docs.select("*", F.expr("cast(null as array<struct<begin: bigint, end: bigint>>) as spans"), F.expr("cast(null as binary) as kept")).schema
    return rows.mapInArrow(run, schema)
