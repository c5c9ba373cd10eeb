"""Nearest neighbours by inner product with cross-polytope hashing.

Each of several tables turns vectors by a pseudo-rotation (random signs and fast
Hadamard transforms, three times) and files every vector under the signed axis
nearest to it.  A query looks under several of its own nearest axes in every
table, and the vectors found there are ranked by their exact inner product.

Vectors of any length are first lifted to a common one by one more component,
which turns the order of inner products into an order of angles.  The lift turns
short vectors away from every query, so vectors are filed in bands of similar
length, each lifted to the longest of its own band, and a query looks in all bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from namelink.llm.common import saved, ship_package
from namelink.llm.vectors import common_length, matrix, unpacked, usable

SAMPLE = 64  # queries compared with all vectors, to learn how many axes must be looked under
SURE = 0.97  # of the neighbours of these queries that must be found
TILE = 8192  # filed vectors of one axis, and queries, that a task holds
NEAR = 1e-9  # sums in another order differ by less


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows of ``x`` (a power of two long), scaled to keep their length."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width) / np.sqrt(width)


def axes(x: np.ndarray, table: int, probes: int, seed: int = 17) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row after the table's rotation, nearest first.

    Axis ``k`` has number ``k``, its negative ``k`` plus the padded length.
    """
    width = 1 << (x.shape[1] - 1).bit_length()
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    y = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for sign in signs:
        y = hadamard(y * sign)
    return np.argsort(-np.hstack([y, -y]), axis=1, kind="stable")[:, :probes]


def best_in_tile(queries: pd.DataFrame, filed: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query with the filed vectors, ties to the smaller id."""
    x, ids, out = unpacked(filed["vector"]), filed["id"].to_numpy(), []
    for at in range(0, len(queries), 256):
        some = queries.iloc[at : at + 256]
        q, own = unpacked(some["vector"]), some["id"].to_numpy()
        score = q @ x.T
        score[own[:, None] == ids[None, :]] = -np.inf
        floor = np.partition(score, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.finfo(float).max)
        i, j = np.nonzero((score >= floor[:, None] - NEAR) & (score > -np.inf))
        exact = (q[i] * x[j]).sum(axis=1)  # a vector's sum does not depend on its neighbours
        order = np.lexsort((ids[j], -exact, i))
        place = np.arange(len(order)) - np.searchsorted(i[order], i[order])
        order = order[place < k]
        out.append(pd.DataFrame({"query_id": own[i[order]], "vec_id": ids[j[order]], "score": exact[order]}))
    return pd.concat(out)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, probes: int | None = None
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id``, ``score``; equal scores are ordered by ``vec_id``.  A query never
    finds its own id.  Vectors that are null, zero, of another length than most,
    or not finite in some component take no part, nor do rows without ``vec_id``.
    Of rows that repeat a ``vec_id``, the one with the smallest components in order
    counts.  A query looks under its ``probes`` nearest axes in every table.  Without
    ``probes``, the number is the least under which ``SAMPLE`` queries, compared with all
    vectors, find the share ``SURE`` of their neighbours.  A query whose axes hold fewer than
    ``k`` others looks under all axes.
    """
    ship_package(vectors.sparkSession)
    length = common_length(vectors.where(usable()))

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>"))
        rows = rows.where(F.col("id").isNotNull() & usable() & (F.size("embedding") == length))
        return rows.groupBy("id").agg(F.min("embedding").alias("embedding"))

    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    band = F.floor(F.log2(square) + 0.5).cast("int")  # equal lengths of about 1 lie in the middle of theirs
    longest = dict(prepared(vectors).groupBy(band).agg(F.max(square)).collect())

    def filing(query: bool, probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch["embedding"])
                data = pa.array([row.tobytes() for row in x.astype("<f4")], pa.binary())
                norm = (x * x).sum(axis=1, keepdims=True)
                target = norm if query else np.array([longest[b] for b in batch["band"].to_pylist()]).reshape(-1, 1)
                x = np.hstack([x, np.sqrt(np.maximum(0, target - norm))]) / np.sqrt(target)
                for table in range(tables):
                    found = axes(x, table, probes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), table)), pa.array(list(found), pa.list_(pa.int64())), batch["band"], batch["id"], data],
                        names=["table", "axes", "band", "id", "vector"],
                    )

        return run

    def filed(df: DataFrame, query: bool, probes: int) -> DataFrame:
        schema = "table bigint, axes array<bigint>, band int, id bigint, vector binary"
        rows = prepared(df).withColumn("band", band).mapInArrow(filing(query, probes), schema)
        return rows.select("table", F.explode("axes").alias("axis"), "band", "id", "vector")

    index = saved(filed(vectors, False, 1), "filed-vectors")
    tiles = index.groupBy("table", "axis", "band").agg(F.expr(f"(count(*) + {TILE - 1}) div {TILE}").alias("tiles"))
    tiles = saved(tiles, "axis-tiles")
    index = index.join(F.broadcast(tiles), ["table", "axis", "band"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))

    def search(df: DataFrame, probes: int) -> DataFrame:
        blocks = prepared(df).count() // TILE + 1
        asked = filed(df, True, probes).drop("band").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        asked = asked.join(F.broadcast(tiles), ["table", "axis"])
        asked = asked.withColumn("tile", F.explode(F.expr("sequence(0, tiles - 1)")))
        blocked = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        keys = ["table", "axis", "band", "tile", "block"]
        pairs = asked.drop("tiles").groupBy(*keys).cogroup(blocked.drop("tiles").groupBy(*keys))
        found = pairs.applyInPandas(
            lambda q, x: best_in_tile(q, x, k) if len(q) and len(x) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
            "query_id bigint, vec_id bigint, score double",
        )
        best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(best)
        ).where(F.col("rank") <= k)

    def enough() -> int:
        """How many of the nearest axes must be looked under."""
        some = prepared(queries).orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
        if not len(some):
            return 1
        x = matrix(some["embedding"].combine_chunks())
        asked = pd.DataFrame({"id": some["id"].to_pandas(), "vector": [row.tobytes() for row in x.astype("<f4")]})

        def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (best_in_tile(asked, part[at : at + TILE], k) for part in parts for at in range(0, len(part), TILE))

        best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        near = index.where("table = 0").select("id", "vector").mapInPandas(compare, "query_id bigint, vec_id bigint, score double")
        near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", F.col("vec_id").alias("id"))
        places = index.select("id", "table", "axis").join(F.broadcast(near), "id").toPandas()  # SAMPLE * k * tables rows at most
        if places.empty:
            return 1
        x = np.hstack([x / np.sqrt((x * x).sum(axis=1, keepdims=True)), np.zeros((len(x), 1))])
        order = np.stack([axes(x, table, 1 << 30).argsort(axis=1) for table in range(tables)])  # how near each axis is
        row = pd.Series(np.arange(len(asked)), asked["id"])[places["query_id"]].to_numpy()
        places["needed"] = order[places["table"], row, places["axis"]] + 1
        needed = np.sort(places.groupby(["query_id", "id"])["needed"].min())
        return int(needed[int(np.ceil(SURE * len(needed))) - 1])

    found = saved(search(queries, probes or enough()), "neighbours")
    done = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    few = queries.join(done, "vec_id", "left_anti")
    if not prepared(few).isEmpty():
        again = saved(search(few, 1 << 30), "neighbours")
        found = found.join(again.select("query_id").distinct(), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")
