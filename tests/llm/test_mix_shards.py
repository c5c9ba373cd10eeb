"""Source mixing against a plain computation; shards hold every record once and evenly."""

import re
from collections import Counter, defaultdict

import pytest

from namelink.llm.sharding import write_shards
from namelink.llm.source_mix import mixed, word_shares


def plain_targets(sizes):
    """Share by weight, cut at twice the size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        whole, given = sum(weight[s] for s in open_), left
        for s in list(open_):
            target[s] += given * weight[s] / whole
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


def test_each_source_gives_its_target(odd_docs, no_docs):
    rows = word_shares(odd_docs).collect()
    count = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count() and all(r["size"] == count[r.doc_id] for r in rows)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, word_shares(odd_docs.repartition(7)).collect()))
    assert word_shares(no_docs).count() == 0


def test_mixed_corpus_has_the_words_taken(odd_docs, no_docs):
    docs = odd_docs.where("doc_id != 3")
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed(docs).collect())
    assert words == sum(r.taken for r in word_shares(docs).collect())
    assert mixed(docs).columns == docs.columns and mixed(no_docs).count() == 0


def test_shards_hold_every_record_once(odd_docs, no_docs, tmp_path):
    rows = write_shards(odd_docs, str(tmp_path / "a"), shards=7, bucket_bytes=20_000).collect()
    assert Counter(map(str, odd_docs.collect())) == Counter(str(r).split(", slot=")[0] + ")" for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [r.doc_id for r in rows] != sorted(r.doc_id or 0 for r in rows)
    assert write_shards(no_docs, str(tmp_path / "b")).count() == 0
