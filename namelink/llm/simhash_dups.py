"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are grouped by the number of ones in each quarter.  Two
fingerprints within the radius differ by no more than it in the sum of these four
counts' differences, so only tiles of neighbouring groups meet; every other pair
of tiles is skipped without losing a link.  Inside a pair of tiles numpy
compares all fingerprints by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.common import components, link_roots, saved, ship_package

SEED = 42
TILE = 1024  # fingerprints in a tile
CHUNK = 1 << 15  # shingles whose bits are added at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if more than half their hashes have it.

    Words stand between ASCII white space, A-Z in lower case.  A text with fewer
    words than ``shingle`` is one shingle; one without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def close_pairs(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that join all ``fingerprint`` values within ``radius`` bits of each other.

    Where a pair of tiles has more links than fingerprints, only as many are
    returned as keep the same fingerprints connected.
    """
    ones = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))).cast("long") for k in range(4)]
    cell = ones[0] + ones[1] * 32 + ones[2] * 1024 + ones[3] * 32768
    cells = saved(distinct.select("fingerprint", cell.alias("cell")), "fingerprint-cells")
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.expr(f"(n + {TILE - 1}) div {TILE}"))
    tiles = cells.join(sizes, "cell").groupBy("cell", tile.alias("tile")).agg(F.collect_list("fingerprint").alias("values"))
    tiles = saved(tiles, "fingerprint-tiles")

    steps = product(range(-radius, radius + 1), repeat=4)
    near = [s for s in steps if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]  # each pair of cells once
    moves = F.array(*[F.lit(a + b * 32 + c * 1024 + d * 32768).cast("long") for d, c, b, a in near])
    left = tiles.select("cell", F.col("tile").alias("left_tile"), F.col("values").alias("left"), F.explode(moves).alias("move"))
    left = left.select((F.col("cell") + F.col("move")).alias("cell"), "move", "left_tile", "left")
    pairs = left.join(tiles, "cell").where("move != 0 or left_tile <= tile").select("left", "values")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[np.ndarray] = []
            for one, other in zip(batch["left"], batch["values"], strict=True):
                x, y = (v.values.to_numpy().view("<u8") for v in (one, other))
                i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
                if len(i) > len(x) + len(y):
                    both = np.concatenate([x, y])
                    value, place = np.unique(both, return_inverse=True)
                    root = link_roots(len(value), place[i], place[len(x) + j])
                    ends.append(np.stack([value, value[root]]))
                elif len(i):
                    ends.append(np.stack([x[i], y[j]]))
            a, b = (np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), "<u8")).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group the rows of ``docs``: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Null, empty
    and blank texts have fingerprint zero and link like others.  Repeated rows
    share a group; a row without ``doc_id`` gets its group's id, which is null
    only if no row there has one.  Other columns are ignored.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(close_pairs(distinct, radius)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    first = known.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(known.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
