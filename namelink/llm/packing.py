"""Pack documents into training sequences of several context sizes.

Documents are routed by length: whole windows of the largest size are cut off
first, and what is left goes to the smallest tier that holds it.  Each tier is
packed from its own documents, and the gap in a window is filled with pieces of
documents from the shorter tiers.  What finally remains is cut at powers of two,
so nothing is padded.  Sequences are dealt into step groups of equal token count.

Every task packs the documents of its own partition in groups of bounded size.
No token is shuffled, a hot source cannot fill a task, and a lost task is
simply packed again.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from namelink.llm.common import ship_package
from namelink.llm.wordpieces import encoder

PACKED_DDL = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, sequence_length bigint, step_group bigint"
)
Piece = tuple[int, int, int]  # document's place in the group, first id, number of ids


def fill(room: int, tiers: list[deque[Piece]]) -> list[Piece]:
    """Take pieces from ``tiers`` (longest first) until ``room`` ids are filled or nothing is left.

    A document that fits is taken whole; the last one is cut to close the gap,
    and its rest stays at the head of its tier.
    """
    taken: list[Piece] = []
    for tier in tiers:
        while tier and room >= tier[0][2]:
            taken.append(tier.popleft())
            room -= taken[-1][2]
    rest = next((tier for tier in reversed(tiers) if tier), None)
    if room and rest:
        doc, start, length = rest.popleft()
        taken.append((doc, start, room))
        rest.appendleft((doc, start + room, length - room))
    return taken


def pack(lengths: list[int], window: int, tiers: int) -> list[list[Piece]]:
    """Sequences of pieces that hold each id of documents with these ``lengths`` exactly once.

    Every sequence is as long as a tier's context (``window`` halved up to
    ``tiers - 1`` times) or, for the few ids left at the end, a smaller power of two.
    """
    sizes = [window >> k for k in range(tiers)]
    waiting: list[deque[Piece]] = [deque() for _ in sizes]
    sequences: list[list[Piece]] = []
    for doc, length in enumerate(lengths):
        cut = length - length % window
        sequences += [[(doc, at, window)] for at in range(0, cut, window)]
        if length > cut:
            tier = max(k for k, size in enumerate(sizes) if size >= length - cut)
            waiting[tier].append((doc, cut, length - cut))
    for k, size in enumerate(sizes):
        left = sum(piece[2] for tier in waiting[k:] for piece in tier)
        while waiting[k] and left >= size:
            sequences.append(fill(size, waiting[k:]))
            left -= size
        if k + 1 < len(sizes):  # too little for one more window: the next tier packs it
            waiting[k + 1].extendleft(reversed(waiting[k]))
            waiting[k].clear()
    size = sizes[-1]
    while left := sum(piece[2] for piece in waiting[-1]):
        while size > left:
            size >>= 1
        sequences.append(fill(size, waiting[-1:]))
    return sequences


def packed(
    docs: DataFrame, tokenizer: str, end: int = 2, window: int = 4096, tiers: int = 5,
    group_tokens: int = 1 << 21, step_tokens: int = 1 << 16,
) -> DataFrame:
    """Pack every ``text`` into sequences; one row for each piece of a document.

    ``window`` is a power of two.  ``end`` closes each document; a null or empty
    text is that id alone.  Rows that repeat a ``doc_id`` or lack one are packed
    like any other; other columns are ignored.  A group closes at
    ``group_tokens`` ids, and a step group holds ``step_tokens`` ids of sequences
    with one length, or what its group has of them.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, number = encoder(tokenizer), TaskContext.get().partitionId() << 36
        held: list[int | None] = []
        ids: list[np.ndarray] = []

        def group(first: int) -> tuple[pa.RecordBatch, int]:
            rows, filled = [], {}
            sequences = pack([len(x) for x in ids], window, tiers)
            for k, pieces in enumerate(sequences):
                size, offset = sum(p[2] for p in pieces), 0
                step = filled.get(size, 0) // max(1, step_tokens // size)
                filled[size] = filled.get(size, 0) + 1
                for doc, start, length in pieces:
                    crc = zlib.crc32(ids[doc][start : start + length])
                    rows.append(
                        (held[doc], start, length, crc, len(ids[doc]), first + k, offset, size, first + (step << 8) + size.bit_length())
                    )
                    offset += length
            arrays = [pa.array(c, pa.int64()) for c in zip(*rows)]
            return pa.RecordBatch.from_arrays(arrays, names=[x.split()[0] for x in PACKED_DDL.split(", ")]), len(sequences)

        n = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                held.append(doc_id)
                ids.append(words.encode(text.as_py(), end))
                n += len(ids[-1])
                if n >= group_tokens:
                    rows, used = group(number)
                    yield rows
                    held, ids, n, number = [], [], 0, number + used
        if held:
            yield group(number)[0]

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(run, PACKED_DDL)
