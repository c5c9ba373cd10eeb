"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order.  Inverted
lists hold the vectors by pivot; vectors of a list that share at least two of
their nearest pivots are compared by cosine.  A pair is counted only in the lists
of its two lowest shared pivots, so it counts once.  Equal vectors are one entry
with a weight, and long lists are cut into tiles that meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.common import components, link_roots, saved, ship_package
from namelink.llm.vectors import common_length, matrix, unpacked, usable

TILE = 2048  # vectors of one list that a task holds of each side
EDGE = 1e-12  # cosines this close to the threshold count as equal to it


def choose_pivots(vectors: DataFrame, n: int, sample: int = 4096, apart: float = 0.6) -> np.ndarray:
    """Up to ``n`` unit vectors with cosines below ``apart`` to each other.

    They come from a sample of ``sample`` vectors in the order of a seeded hash;
    a sample of copies would describe all of them alike.  Coordinate axes make
    up for missing ones.
    """
    rows = vectors.orderBy(F.xxhash64(F.lit(3), "id"), "id").limit(sample).select("embedding").toArrow()["embedding"]
    points = matrix(rows.combine_chunks())
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    chosen = np.zeros((0, points.shape[1]))
    for point in points:
        if len(chosen) < n and (chosen @ point < apart).all():
            chosen = np.vstack([chosen, point])
    return np.vstack([chosen, np.eye(points.shape[1])])[:n]


def links_in_list(pivot: int, own: pd.DataFrame, other: pd.DataFrame | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked vectors in ``own`` and ``other`` (or ``own`` again) whose lowest shared pivot is ``pivot``."""
    left, right = own, own if other is None else other
    pivots = [np.stack(side["pivots"].to_numpy()) for side in (left, right)]
    points = [unpacked(side["vector"]) for side in (left, right)]
    points = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in points]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for second in np.intersect1d(pivots[0], pivots[1]):
        if second <= pivot:
            continue
        rows, columns = (np.nonzero((p == second).any(1))[0] for p in pivots)
        for at in range(0, len(rows), 256):
            some = rows[at : at + 256]
            i, j = np.nonzero(points[0][some] @ points[1][columns].T >= threshold - EDGE)
            i, j = some[i], columns[j]
            if other is None:
                i, j = i[i < j], j[i < j]
            for cut in range(0, len(i), 1 << 16):
                x, y = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
                shared = (pivots[0][x][:, :, None] == pivots[1][y][:, None, :]).any(2)
                lower = (shared & (pivots[0][x] < second)).sum(1) == 1  # the list's own pivot, no other
                first = (shared & (pivots[0][x] == pivot)).any(1)
                found.append((x[lower & first], y[lower & first]))
    return tuple(np.concatenate(ends) if ends else np.zeros(0, np.int64) for ends in zip(*found)) or (np.zeros(0, np.int64),) * 2


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, pivots: int = 256, nearest: int = 8
) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) with cosine ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id``, the smallest ``vec_id`` reachable.  A vector that is null,
    zero, of another length than most, or not finite in some component links with
    nothing.  Repeated rows link with each other.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    rows = rows.withColumn("ok", usable() & (F.size("embedding") == common_length(rows.where(usable()))))
    grouped = rows.where("ok").groupBy("embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("low"))
    distinct = saved(grouped.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    points = choose_pivots(distinct, pivots)
    kept = min(nearest, len(points))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["embedding"])
            near = np.sort(np.argsort(-(x @ points.T), axis=1, kind="stable")[:, :kept], axis=1).astype(np.int32)
            data = [row.tobytes() for row in x.astype("<f4")]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["weight"], pa.array(list(near), pa.list_(pa.int32())), pa.array(data, pa.binary())],
                names=["id", "weight", "pivots", "vector"],
            )

    described = saved(
        distinct.select("id", "weight", "embedding").mapInArrow(
            describe, "id bigint, weight bigint, pivots array<int>, vector binary"
        ),
        "described-vectors",
    )
    lists = described.withColumn("pivot", F.explode("pivots"))
    sizes = lists.groupBy("pivot").agg(F.expr(f"(count(*) + {TILE - 1}) div {TILE}").alias("tiles"))
    lists = lists.join(F.broadcast(sizes), "pivot").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    lists = lists.withColumn("with", F.explode(F.expr("sequence(0, tiles - 1)")))
    lists = lists.withColumn("one", F.least("tile", "with")).withColumn("two", F.greatest("tile", "with"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pivot, one, two = key
        own = group[group["tile"] == one]
        other = None if one == two else group[group["tile"] == two]
        i, j = links_in_list(pivot, own, other, threshold)
        if other is not None:
            group, j = pd.concat([own, other]), j + len(own)
        ids, weight = group["id"].to_numpy(), group["weight"].to_numpy()
        n = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
        root = link_roots(len(ids), i, j)
        return pd.DataFrame({"id": ids, "other": ids[root], "n": n.astype(np.int64)})[n > 0]

    found = lists.select("pivot", "one", "two", "tile", "id", "weight", "pivots", "vector").groupBy("pivot", "one", "two")
    found = saved(found.applyInPandas(compare, "id bigint, other bigint, n bigint"), "vector-links")
    groups = components(found.selectExpr("id as a", "other as b")).withColumnRenamed("node", "id")
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = distinct.join(groups, "id", "left").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = known.groupBy("component").agg(F.min("low").alias("component_id"))
    known = known.join(first, "component").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id", F.lit(True).alias("ok")
    )
    return rows.join(known, ["embedding", "ok"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
