"""Searches, links and repeated passages against brute force on rows made up for these tests."""

import random
from hashlib import sha256

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from namelink.llm import ann, pivot_dups, repeats, simhash_dups

VECTORS = "vec_id bigint, embedding array<float>, n bigint, id bigint, tile string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 24))
    x[40:80] = x[40] + 0.02 * rng.normal(size=(40, 24))
    x[90:100] = x[90]
    x[110:120] = x[110] * np.linspace(0.5, 3, 10)[:, None]
    rows = [(i, v.astype("f4").tolist(), 1, 2, "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, VECTORS), {i: np.array(v, "f8") for i, v, *_ in rows[:300]}


def reachable(links):
    """Smallest member of each node's component."""
    low = {a: a for a in links}
    for start in sorted(links):
        stack = [start] if low[start] == start else []
        while stack:
            for b in links[stack.pop()]:
                if low[b] > start:
                    low[b] = start
                    stack.append(b)
    return low


def test_nearest_vectors(spark, vectors):
    table, x = vectors
    rows = ann.nearest(table, table.where("vec_id % 20 = 0"), k=7).collect()
    found, right = {}, 0
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id], abs=1e-9) and r.query_id != r.vec_id
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert set(found) == {i for i in x if i % 20 == 0}
    for q, got in found.items():
        best = sorted((-(x[q] @ x[i]), i) for i in x if i != q)[:7]
        right += len({i for _, i in best} & {i for _, i in got})
        assert got == sorted(got) and len(got) == 7
    assert right >= 0.9 * 7 * len(found)
    assert len(ann.nearest(table.where("vec_id < 5"), table.where("vec_id = 0")).collect()) == 4
    assert ann.nearest(table.limit(0), table.limit(0)).count() == 0


def test_linked_vectors(spark, vectors, monkeypatch):
    table, x = vectors
    unit = {i: v / np.linalg.norm(v) for i, v in x.items()}
    links = {a: [b for b in unit if a != b and unit[a] @ unit[b] >= 0.9] for a in unit}
    low = reachable(links)
    for tile in (2048, 16):
        monkeypatch.setattr(pivot_dups, "TILE", tile)
        got = {r.vec_id: (r.n_links, r.component_id) for r in pivot_dups.near_duplicates(table).collect()}
        assert got == {i: (len(links.get(i, ())), low.get(i, i)) for i in [*x, *range(1000, 1007)]}
    assert pivot_dups.near_duplicates(table.limit(0)).count() == 0


def test_linked_documents(spark, odd_docs, no_docs):
    prints = {}
    for r in odd_docs.collect():
        words = (r.text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        ones = [sum(xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
        prints.setdefault(r.doc_id, sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles)))
    rows = simhash_dups.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.fingerprint % 2**64 == prints[r.doc_id] for r in rows)
    ids = [i for i in prints if i is not None]
    low = reachable({a: [b for b in ids if a != b and (prints[a] ^ prints[b]).bit_count() <= 3] for a in ids})
    assert all(r.component_id == low[r.doc_id] for r in rows if r.doc_id is not None)
    assert simhash_dups.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_link_in_any_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash_dups, "TILE", 8)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(6)}
    signed = [int(np.uint64(v).view("i8")) for v in values]
    pairs = simhash_dups.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 3).collect()
    near = lambda a, b: (a % 2**64 ^ b % 2**64).bit_count() <= 3
    links, got = {a: [b for b in signed if a != b and near(a, b)] for a in signed}, {a: [] for a in signed}
    for a, b in pairs:
        got[a].append(b)
        got[b].append(a)
    assert reachable(got) == reachable(links)


@pytest.mark.parametrize("shard", [4096, 5])
def test_repeated_passages_go(spark, odd_docs, no_docs, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = text(150)
    more = [(200 + i, text(rng.randrange(90)) + shared[rng.randrange(20) :] + text(90), None, None, 0, 0, 0) for i in range(40)]
    docs = odd_docs.union(spark.createDataFrame([*more, (300, "ab" * 200, *[None] * 5)], odd_docs.schema))
    window, places = 100, {}
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for at, (_, data) in enumerate(rows):
        for i in range(len(data) - window + 1):
            places.setdefault(data[i : i + window], []).append((at, i))
    gone = [bytearray(len(data)) for _, data in rows]
    for found in places.values():
        for at, i in found if len(found) > 1 else []:
            gone[at][i : i + window] = b"\1" * window
    want = sorted((str(i), sha256(bytes(b for b, g in zip(d, m) if not g)).digest()) for (i, d), m in zip(rows, gone))
    got = repeats.without_repeats(docs, window).collect()
    assert sorted((str(r.doc_id), sha256(r.kept).digest()) for r in got) == want
    assert sum(s.end - s.begin for r in got for s in r.spans) == sum(map(sum, gone))
    assert repeats.without_repeats(no_docs).count() == 0


def test_copies_of_a_text_with_repeats_and_clashing_columns(spark):
    rng = random.Random(6)
    part = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(3)]
    texts = [part[0] + part[1]] * 300 + ["x" + part[1] + part[2], part[2] + "y"]
    rows = [(i, t, "a", 7, 8) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, key int, size int").repartition(5)
    got = {r.doc_id: r for r in repeats.without_repeats(docs, 200).collect()}
    assert len(got) == 302 and all(got[i].kept == b"" for i in range(300))
    assert (bytes(got[300].kept), bytes(got[301].kept)) == (b"x", b"y")
    assert all((r.runs, r.key, r["size"]) == ("a", 7, 8) for r in got.values())


def test_cuts_spare_other_characters(spark):
    part = "".join(random.Random(7).choices("äß€abc", k=200))
    data = part.encode()
    texts = ["\ufffdé" + part + "é\ufffd", "è" + part + "è"]  # é and è share their first byte
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeats.without_repeats(docs, characters=True).collect()}
    assert kept == {0: "\ufffdé\ufffd", 1: "è"}
    assert repeats.whole_characters(data, [(0, len(data))]) == [(0, len(data))]
    assert repeats.whole_characters("a€€b".encode(), [(2, 3), (5, 6)]) == [(1, 7)]
