"""Token-id files with random access: directly addressable codes.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap marks the ids that go on, whose next chunks stand in level 1,
and so on.  A rank directory over each bitmap says how many marked ids stand
before a position, so any single token is found without decoding others.

A file set is a folder of Parquet files whose rows are blocks: documents in
ascending ``doc_id`` order, their lengths, and one encoded run of ids.  Spark
writes and commits it, so it lives on any storage that Spark reaches and
survives a lost executor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.common import ship_package
from namelink.llm.wordpieces import encoder

RANK_STEP = 512  # ids between two entries of a rank directory
BLOCK_TOKENS = 1 << 20  # a block closes once it holds as many ids
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("before", pa.int64()),
        ("levels", pa.list_(LEVEL)),
    ]
)
BLOCK_DDL = (
    "part int, block int, doc_ids array<bigint>, lengths array<bigint>, before bigint,"
    " levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Unsigned ids as levels of 8-bit chunks, continuation bitmaps and rank directories."""
    levels = []
    while True:
        more = ids > 255
        before = np.concatenate([[0], np.cumsum(more)])[:-1:RANK_STEP] if len(ids) else np.zeros(0)
        levels.append(
            {
                "chunks": (ids & 255).astype(np.uint8).tobytes(),
                "more": np.packbits(more, bitorder="little").tobytes(),
                "ranks": before.astype("<u4").tobytes(),
            }
        )
        if not more.any():
            return levels
        ids = ids[more] >> 8


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block, as unsigned 32-bit integers."""
    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at ``position``, read from one chunk of each level that it reaches."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        if not level["more"][position >> 3] >> (position & 7) & 1:
            break
        start = position // RANK_STEP
        rank = int.from_bytes(level["ranks"][4 * start : 4 * start + 4], "little")
        bits = int.from_bytes(level["more"][start * RANK_STEP // 8 : (position >> 3) + 1], "little")
        position = rank + (bits & ((1 << (position - start * RANK_STEP)) - 1)).bit_count()
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 1, parts: int | None = None) -> None:
    """Write the ids of every ``text`` in ascending ``doc_id`` order to the new folder ``path``.

    ``end`` closes each document.  A null or empty text is that id alone; rows
    without ``doc_id`` come first; rows that repeat a ``doc_id`` are all kept.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, part = encoder(tokenizer), TaskContext.get().partitionId()
        held, ids, n, before, number = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            row = {
                "part": part, "block": number, "doc_ids": held, "lengths": [len(x) for x in ids],
                "before": before, "levels": encode_levels(np.concatenate(ids)),
            }
            return pa.RecordBatch.from_pylist([row], BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                held.append(doc_id)
                ids.append(words.encode(text.as_py(), end))
                n += len(ids[-1])
                if n >= BLOCK_TOKENS:
                    yield block()
                    held, ids, n, before, number = [], [], 0, before + n, number + 1
        if held:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a file set: its place, length and the checksum of its ids.

    ``start`` counts the ids of all documents before it: a block knows the ids
    before it in its partition, and the driver adds up one number for each
    written partition.
    """
    ship_package(spark)
    table = spark.read.schema(BLOCK_DDL).parquet(path)
    total = F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
    sums = sorted(table.groupBy("part").agg(total).collect())
    starts = np.cumsum([0, *(n for _, n in sums)], dtype=np.int64)
    first = spark.createDataFrame([(p, int(s)) for (p, _), s in zip(sums, starts)], "part int, part_start bigint")
    placed = table.join(F.broadcast(first), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decode_levels(row["levels"]), np.cumsum(row["lengths"], dtype=np.int64)
                begins = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["at"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.select("doc_ids", "lengths", "levels", (F.col("part_start") + F.col("before")).alias("at")).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
