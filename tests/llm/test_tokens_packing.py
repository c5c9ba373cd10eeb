"""Token files round-trip exactly; packing holds every token once and pads nothing."""

from collections import defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namelink.llm.packing import pack, packed
from namelink.llm.token_files import decode_levels, encode_levels, read_token_files, token_at, write_token_files
from namelink.llm.wordpieces import default_tokenizer


def plain_ids(text, end):
    encoder = Tokenizer.from_file(default_tokenizer())
    return np.array([*encoder.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_levels_give_back_all_ids_and_any_single_one(ids):
    levels = encode_levels(np.array(ids, "<u4"))
    assert decode_levels(levels).tolist() == ids
    for k in range(0, len(ids), 97):
        assert token_at(levels, k) == ids[k]


def test_token_files_equal_plain_encoding(spark, odd_docs, no_docs, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "a"), default_tokenizer(), parts=4)
    rows = read_token_files(spark, str(tmp_path / "a")).collect()
    want = sorted((r.doc_id is not None, r.doc_id or 0, crc32(plain_ids(r.text, 1))) for r in odd_docs.collect())
    rows.sort(key=lambda r: r.start)
    assert [(r.doc_id is not None, r.doc_id or 0) for r in rows] == [w[:2] for w in want]
    assert sorted(r.ids_crc32 for r in rows) == sorted(w[2] for w in want)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    write_token_files(no_docs, str(tmp_path / "b"), default_tokenizer())
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


@given(st.lists(st.integers(1, 3000), max_size=60))
def test_packing_plan_holds_each_id_once_without_padding(lengths):
    seen = defaultdict(list)
    for pieces in pack(lengths, 512, 4):
        size = sum(p[2] for p in pieces)
        assert size <= 512 and size & (size - 1) == 0
        for doc, start, length in pieces:
            seen[doc].append((start, start + length))
    for doc, length in enumerate(lengths):
        spans = sorted(seen[doc])
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] == length


def test_packed_pieces_carry_the_documents_ids(odd_docs, no_docs):
    pieces = packed(odd_docs.where("doc_id != 3"), default_tokenizer(), group_tokens=20_000).collect()
    texts = {r.doc_id: plain_ids(r.text, 2) for r in odd_docs.collect()}
    assert sum(p.length for p in pieces) == sum(len(texts[k]) for k in texts if k not in (3, None))
    sequences = defaultdict(list)
    for p in pieces:
        ids = texts[p.doc_id]
        assert p.doc_tokens == len(ids) and p.ids_crc32 == crc32(ids[p.start : p.start + p.length])
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == np.cumsum([0, *(n for _, n in spans)])[:-1].tolist()
    assert packed(no_docs, default_tokenizer()).count() == 0
