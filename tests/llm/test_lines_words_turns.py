"""Common lines, spelling variants and conversation repair against plain versions.  All texts are made up for these tests."""

import itertools
import random
from collections import Counter

import pytest

from namelink.llm import line_dups, spelling, turns

LONG = "this line has enough letters"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_common_lines_stay_in_the_last_document_only(spark):
    texts = {
        1: f"a\n  {LONG.upper()}\t\nshort\nb", 2: f"{LONG}\n{LONG}\nshort", 3: f"short\n{LONG}\n{LONG}", 4: "short\n", 5: None, 6: "",
        7: "ÉÉÉÉ is twenty letters long", 8: "éééé is twenty letters long", 9: "ÉÉÉÉ is twenty letters long",
    }
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in texts.items()], "doc_id long, text string, n_lines int, place string")
    got = rows(line_dups.without_common_lines(docs), "doc_id", "n_lines", "n_dropped", "kept", "place")
    assert got == [
        (1, 4, 1, "a\nshort\nb", "x"), (2, 3, 2, "short", "x"), (3, 3, 0, texts[3], "x"), (4, 2, 0, "short\n", "x"), (5, 1, 0, "", "x"), (6, 1, 0, "", "x"),
        (7, 1, 0, texts[7], "x"), (8, 1, 0, texts[8], "x"), (9, 1, 0, texts[9], "x"),
    ]


def test_lines_of_repeated_rows_and_missing_ids(spark, no_docs, odd_docs):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (1, "x\n" + LONG), (2, LONG), (None, LONG), (None, LONG)], "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in line_dups.without_common_lines(docs).collect())  # two documents
    more = docs.union(spark.createDataFrame([(3, LONG)], docs.schema))
    got = rows(line_dups.without_common_lines(more), "doc_id", "kept")
    assert got == sorted([(1, ""), (1, ""), (1, "x"), (2, ""), (3, LONG), (None, LONG), (None, LONG)], key=str)
    assert line_dups.without_common_lines(no_docs).count() == 0
    assert line_dups.without_common_lines(odd_docs).count() == odd_docs.count()


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(250)} | {"a" * 40, "a" * 41, "straße", "STRAßE"}
    texts = [" ".join([w] * rng.choice((1, 4, 5, 9, 30, 200))) for w in words]
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "7 (aabbab)AABBAB.aabbab-aabbab aabbab!"]], "text string, n int").repartition(3)
    lower = Counter(w.lower() for t in texts for w in t.split() if len(w) >= 6) + Counter(aabbab=5)
    known = {w: k for w, k in lower.items() if k >= 5}
    close = {w: [x for x in known if near(w, x)] for w in known}

    def form(w):
        best = min(close[w], key=lambda x: (-known[x], x), default=None)
        return best if best and known[best] >= 5 * known[w] else None

    def root(w):
        return root(form(w)) if form(w) else w

    want = sorted(((w, form(w), root(w), k, len(close[w]), known.get(form(w))) for w, k in known.items()), key=str)
    assert rows(spelling.variants(docs), "word", "form", "root", "n", "n_near", "form_n") == want


def test_signatures_do_not_pass_through_the_driver(spark, capsys):
    words = spark.createDataFrame([("colour", 9), ("colours", 5), ("valour", 7)], "word string, n bigint")
    pairs = spelling.close_words(words, 3)
    assert {(r.a_word, r.b_word) for r in pairs.collect()} == {("colour", "colours")}
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_spelling_variants_of_nothing(spark, no_docs, odd_docs):
    assert spelling.variants(no_docs).count() == 0
    assert spelling.variants(odd_docs).where("root is null").count() == 0


def cheapest(conversation):
    """All ways to edit, one by one."""
    seen, best = set(), None
    kinds = []
    for role, text in conversation:
        blank = not text.strip()
        kinds.append("must" if blank or (role, text) in seen else "cut" if text.rstrip()[-1] not in ".!?" else "")
        seen.add((role, text))
    for choice in itertools.product("KRD", repeat=len(conversation)):
        if any(k == "must" and c != "D" for k, c in zip(kinds, choice)):
            continue
        for inserts in itertools.product((0, 1, 2), repeat=len(conversation) + 1):
            audit = "".join("I" * i + c for i, c in zip(inserts, (*choice, "")))
            cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[c] for c in audit) + sum(k == "cut" and c != "D" for k, c in zip(kinds, choice))
            if best and (cost, audit) >= best:
                continue
            places = [role[0] if c == "K" else "*" for (role, _), c in zip(conversation, choice)]
            shape = "".join("*" * i + ("" if c == "D" else p) for i, c, p in zip(inserts, (*choice, "D"), (*places, "")))
            body = shape[1:] if shape[:1] == "s" else shape
            if len(body) % 2 == 0 and (body or not shape) and all(x in ("*", "ua"[k % 2]) for k, x in enumerate(body)):
                best = cost, audit
    return best


@pytest.mark.parametrize("block", [2, 4096])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(turns, "BLOCK", block)
    rng = random.Random(block)
    talks = {k: [(rng.choice(("system", "user", "user", "assistant")), rng.choice(("Yes.", "No!", "well", " ", "Why?", "so"))) for _ in range(rng.randrange(1, 5))] for k in range(60)}
    data = [(k, i, role, text, 0) for k, talk in talks.items() for i, (role, text) in enumerate(talk)]
    found = turns.reports(turns.edits(spark.createDataFrame(data, "conv_id long, turn long, role string, text string, place int").repartition(5)))
    assert {r.conv_id: (r.cost, r.audit) for r in found.collect()} == {k: cheapest(talk) for k, talk in talks.items()}


def test_one_very_long_conversation_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(turns, "BLOCK", 50)
    talk = spark.range(1000).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id = 501, '', id || '.') as text")
    edits = turns.edits(talk)
    (found,) = turns.reports(edits).collect()
    assert (found.blank, found.cost) == (1, 5) and found.audit == "K" * 501 + "DI" + "K" * 498
    inserted = edits.where("edit = 'I'").first()
    assert (inserted.role, inserted.text) == ("assistant", "")


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    data = [(1, None, "user", "Hi."), (1, 0, "assistant", "Yes."), (2, 0, None, None), (None, 1, "user", "So?"), (3, 1, "system", "Be kind."), (4, 1, "user", "Same."), (4, 1, "user", "Same.")]
    found = turns.reports(turns.edits(spark.createDataFrame(data, schema)))
    assert {r.conv_id: (r.audit, r.duplicate, r.illegal) for r in found.collect()} == {
        1: ("KK", 0, 0), 2: ("D", 0, 0), None: ("KI", 0, 0), 3: ("D", 0, 0), 4: ("KDI", 1, 1),
    }
    assert turns.edits(spark.createDataFrame([], schema)).count() == 0


def test_certain_edits_leave_the_tree():
    paths, sent = turns.Survivors(turns.NOTHING), 0
    for k in range(5000):
        paths.turn("user" if k % 2 == 0 else "assistant", None)
        sent += len(list(paths.certain()))
        assert k + 1 - sent < 10  # open turns
