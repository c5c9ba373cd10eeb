"""The LCS ratio and the weighted ratio against independent implementations."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namelink.functions.similarity import best_window_function, lcs_function, lcs_ratio, with_weighted_ratio


def textbook_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(a, b, exact=False):
    if a is None or b is None:
        return 0
    n = len(a) + len(b)
    if n == 0:
        return 100.0 if exact else 100
    value = 100 * (1 - (n - 2 * textbook_lcs(a, b)) / n)
    return value if exact else round(value)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcAB -é李\U0001F600", max_size=40), st.text(alphabet="abcAB -é李\U0001F600", max_size=40))
def test_bit_parallel_lcs_equals_textbook(a, b):
    lcs = lcs_function()
    assert lcs(a, b) == textbook_lcs(a, b) == lcs(b, a)


def test_long_names_have_no_length_limit():
    lcs = lcs_function()
    a = "Maria " * 80
    b = "Mario " * 70
    assert lcs(a, b) == textbook_lcs(a, b)


# Expected scores for hand-picked pairs, including the rounding cases.
SCORES = [
    ("Alice Marden", "Alice Marden", 100),
    ("Jos Novak", "José Novak", 95),
    ("Alice Marden", "Alice M Marden", 92),
    ("Alice Marden", "alice marden", 83),
    ("Alice Marden", "A. Marden", 76),
    ("abcdefghij", "abcdefgxyz", 70),
    ("abcdefghijklm", "abcdefghixyzw", 69),
    ("abcdefgh", "abcdexyz", 62),
    ("kitten", "sitting", 62),
    ("ab", "ax", 50),
    ("Alice Marden", "Marden, Alice", 48),
    ("Alice Marden", "ALICE MARDEN", 25),
    ("", "", 100),
    ("", "x", 0),
    (None, "x", 0),
]


def test_lcs_ratio_column(spark):
    df = spark.createDataFrame(SCORES, "a string, b string, want int")
    got = df.select("want", lcs_ratio(F.col("a"), F.col("b")).alias("got"), lcs_ratio(F.col("b"), F.col("a")).alias("rev"))
    for row in got.collect():
        assert row.got == row.want == row.rev


def test_lcs_ratio_random_pairs(spark):
    import random

    rnd = random.Random(7)
    pairs = [("".join(rnd.choices("ab cdé", k=rnd.randint(0, 25))), "".join(rnd.choices("ab cdé", k=rnd.randint(0, 25)))) for _ in range(400)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.s for r in df.select(lcs_ratio(F.col("a"), F.col("b")).alias("s")).collect()]
    want = [int(round(ratio(a, b, exact=True))) if (a or b) else 100 for a, b in pairs]
    want = [round(ratio(a, b, exact=True)) for a, b in pairs]
    assert got == want


# --- weighted ratio, written out directly from its definition --------------------


def prepare(x):
    x = "".join(c for c in x if ord(c) < 128)
    return re.sub(r"[^A-Za-z0-9_]", " ", x).lower().strip()


def partial(s, t):
    if len(s) > len(t):
        s, t = t, s
    if not s:
        return 0.0
    return max(ratio(s, t[i : i + len(s)], exact=True) for i in range(len(t) - len(s) + 1))


def token_set_strings(a, b):
    sa, sb = set(a.split()), set(b.split())
    sect = " ".join(sorted(sa & sb))
    ab = (sect + " " + " ".join(sorted(sa - sb))).strip()
    ba = (sect + " " + " ".join(sorted(sb - sa))).strip()
    return [(sect, ab), (sect, ba), (ab, ba)]


def weighted(a, b):
    pa, pb = prepare(a), prepare(b)
    if not pa or not pb:
        return 0
    r = max(len(pa), len(pb)) / min(len(pa), len(pb))
    base = ratio(pa, pb, exact=True)
    sa, sb = " ".join(sorted(pa.split())), " ".join(sorted(pb.split()))
    if r < 1.5:
        tsort = ratio(sa, sb, exact=True)
        tset = max(ratio(x, y, exact=True) for x, y in token_set_strings(pa, pb))
        return round(max(base, 0.95 * tsort, 0.95 * tset))
    p = 0.6 if r > 8 else 0.9
    pset = max(partial(x, y) for x, y in token_set_strings(pa, pb))
    return round(max(base, p * partial(pa, pb), 0.95 * p * partial(sa, sb), 0.95 * p * pset))


WEIGHTED_CASES = [
    ("Alice Marden", "Marden, Alice"),
    ("Alice Marden", "ALICE MARDEN"),
    ("Alice M Marden", "Marden"),
    ("Stefan Lee Jinbaba", "S. Jinbaba"),
    ("J", "Johannes Sebastian Bachmann-Oberreiter"),
    ("José Novak", "Jose Novak"),
    ("", "x"),
    ("!!!", "abc"),
    ("a b c d", "d c b a"),
    ("van der Berg", "Berg, van der"),
]


def test_weighted_ratio_matches_definition(spark):
    import random

    rnd = random.Random(11)
    words = ["alice", "marden", "lee", "st", "van", "der", "berg", "jo", "novak", "é"]
    cases = list(WEIGHTED_CASES)
    for _ in range(300):
        a = " ".join(rnd.choices(words, k=rnd.randint(1, 4)))
        b = " ".join(rnd.choices(words, k=rnd.randint(1, 6)))
        cases.append((a, b))
    df = spark.createDataFrame(cases, "a string, b string")
    got = [r.score for r in with_weighted_ratio(df, "a", "b").select("score").collect()]
    want = [weighted(a, b) for a, b in cases]
    assert got == want


def test_best_window_kernel():
    bw = best_window_function()
    assert bw("abc", "xxabcxx") == 3
    assert bw("", "abc") == 0
    assert bw("abcd", "ab") == 2


@pytest.mark.parametrize("a,b", [("Alice Marden", "Alice Marden"), ("Marden", "Marden Alice")])
def test_weighted_ratio_of_equal_words_is_high(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert with_weighted_ratio(df, "a", "b").first().score >= 85
