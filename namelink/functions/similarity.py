"""String similarity: LCS ratio and the weighted ratio, as Spark columns.

Spark has no longest-common-subsequence function, so the LCS length runs as an
Arrow-batched pandas UDF using the bit-parallel algorithm (Allison and Dix
1986; Hyyro 2004): one big-integer add, subtract and mask per character, so the
cost is O(len(a) * len(b) / word size) with no length limit.  Everything around
the kernel (lengths, the ratio, rounding, token handling) stays JVM-side.

The kernels are built inside factory functions so that they are pickled by
value and need no import of this package on the executors.
"""

from __future__ import annotations

from itertools import accumulate, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, IntegerType


def _make_lcs():
    def lcs(a, b):
        if not a or not b:
            return 0
        masks = {}
        for i, ch in enumerate(a):
            masks[ch] = masks.get(ch, 0) | (1 << i)
        full = (1 << len(a)) - 1
        v = full
        for ch in b:
            m = masks.get(ch)
            if m:
                u = v & m
                v = ((v + u) | (v - u)) & full
        return len(a) - v.bit_count()

    return lcs


def _make_best_window_lcs():
    lcs = _make_lcs()

    def best_window(short, long):
        """Largest LCS of ``short`` with any window of ``long`` of equal length."""
        if len(short) > len(long):
            short, long = long, short
        m = len(short)
        if m == 0:
            return 0
        best = 0
        for i in range(len(long) - m + 1):
            got = lcs(short, long[i : i + m])
            if got > best:
                best = got
                if best == m:
                    break
        return best

    return best_window


def lcs_function():
    """The plain-Python LCS length, for tests and executor-side helpers."""
    return _make_lcs()


def best_window_function():
    return _make_best_window_lcs()


def _lcs_udf():
    lcs = _make_lcs()

    @pandas_udf(IntegerType())
    def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
        out = [None if x is None or y is None else lcs(x, y) for x, y in zip(a, b)]
        return pd.Series(out, dtype="Int32")

    # Spark would otherwise copy the call into every filter on its result.
    return lcs_length.asNondeterministic()


def _lcs_many_udf():
    @arrow_udf(ArrayType(IntegerType()))
    def lcs_lengths(a: pa.Array, bs: pa.Array) -> pa.Array:
        counts = [n or 0 for n in bs.value_lengths().to_pylist()]
        names, out = iter(bs.flatten().to_pylist()), []
        for x, n in zip(a.to_pylist(), counts):
            # As in ``lcs``, with the masks of ``x`` made once for all of its names.
            masks: dict[str, int] = {}
            for i, ch in enumerate(x or ""):
                masks[ch] = masks.get(ch, 0) | (1 << i)
            full = (1 << len(x or "")) - 1
            for y in islice(names, n):
                if x is None or y is None:
                    out.append(None)
                    continue
                v = full
                for ch in y:
                    if ch in masks:
                        u = v & masks[ch]
                        v = ((v + u) | (v - u)) & full
                out.append((v ^ full).bit_count())
        offsets = pa.array([0, *accumulate(counts)], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(out, pa.int32()), mask=bs.is_null())

    return lcs_lengths.asNondeterministic()  # called once, as above


def _pairs_udf(kernel_factory):
    kernel = kernel_factory()

    @pandas_udf(ArrayType(IntegerType()))
    def per_pair(xs: pd.Series, ys: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(xs, ys):
            if a is None or b is None:
                out.append(None)
            else:
                out.append([None if x is None or y is None else kernel(x, y) for x, y in zip(a, b)])
        return pd.Series(out, dtype=object)

    return per_pair


_UDFS: dict = {}


def _udf(name, factory):
    if name not in _UDFS:
        _UDFS[name] = factory()
    return _UDFS[name]


def lcs_length(a: Column, b: Column) -> Column:
    """Length of a longest common subsequence of two strings, in code points."""
    return _udf("lcs", _lcs_udf)(a, b)


def lcs_lengths(a: Column, names: Column) -> Column:
    """LCS length of ``a`` against each element of the string array ``names``."""
    return _udf("lcs_many", _lcs_many_udf)(a, names)


def lcs_pairs(xs: Column, ys: Column) -> Column:
    """LCS length of each pair ``(xs[i], ys[i])`` of two string arrays, in one
    kernel call per row."""
    return _udf("lcs_pairs", lambda: _pairs_udf(_make_lcs))(xs, ys)


def best_window_pairs(xs: Column, ys: Column) -> Column:
    """Best-window LCS of each pair ``(xs[i], ys[i])``, in one kernel call per row."""
    return _udf("best_window_pairs", lambda: _pairs_udf(_make_best_window_lcs))(xs, ys)


def ratio_from_lcs(len_a: Column, len_b: Column, lcs: Column) -> Column:
    """Unrounded LCS ratio ``100 * (1 - (n - 2L) / n)`` with n = len_a + len_b.

    Both empty gives 100; one empty gives 0 (L is then 0).  Division by zero
    is guarded, since ANSI mode raises on it.
    """
    n = len_a + len_b
    return F.when(n == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - (n - F.lit(2) * lcs).cast("double") / n.cast("double"))
    )


def round_half_even(x: Column) -> Column:
    """Round a double half-to-even to an int (Spark ``round`` rounds half up)."""
    return F.rint(x).cast("int")


def lcs_ratio_unrounded(a: Column, b: Column) -> Column:
    """Unrounded LCS ratio of two strings; a NULL side gives 0."""
    value = ratio_from_lcs(F.length(a), F.length(b), lcs_length(a, b))
    return F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(value)


def lcs_ratio(a: Column, b: Column) -> Column:
    """LCS ratio from 0 to 100, rounded half-even; a NULL side gives 0."""
    return round_half_even(lcs_ratio_unrounded(a, b))


# --- weighted ratio -------------------------------------------------------


def prepare(c: Column) -> Column:
    """Drop non-ASCII characters, turn other non-word characters into spaces,
    lower-case and trim."""
    ascii_only = F.regexp_replace(c, r"[^\x00-\x7F]", "")
    spaced = F.regexp_replace(ascii_only, r"[^A-Za-z0-9_]", " ")
    return F.trim(F.lower(spaced))


def _words(c: Column) -> Column:
    return F.filter(F.split(c, " +"), lambda t: t != "")


def _join(words: Column) -> Column:
    return F.array_join(words, " ")


def with_weighted_ratio(df: DataFrame, a: str, b: str, out: str = "score") -> DataFrame:
    """Add ``out``: the two names scored 0 to 100, tolerant of case, word
    order and partial overlap.

    Both sides are prepared (``prepare``); an empty side scores 0.  With
    ``r`` the longer over the shorter length: below 1.5 the score is the best
    of the plain ratio and 0.95 times the sorted-token and token-set ratios;
    otherwise the partial (best-window) forms of those, scaled by 0.9, or by
    0.6 when ``r`` exceeds 8.  Only the forms a row needs are computed, and
    each intermediate is a column of its own so it is evaluated once.
    """
    c = F.col
    t = df.withColumns({"_pa": prepare(c(a)), "_pb": prepare(c(b))})
    t = t.withColumns({"_la": F.length("_pa"), "_lb": F.length("_pb"), "_wa": _words(c("_pa")), "_wb": _words(c("_pb"))})
    shorter = F.least("_la", "_lb")
    r = F.when(shorter > 0, F.greatest("_la", "_lb").cast("double") / shorter.cast("double"))
    t = t.withColumns({"_usable": (c("_la") > 0) & (c("_lb") > 0), "_r": r})
    t = t.withColumns({"_full": c("_usable") & (c("_r") < 1.5), "_part": c("_usable") & (c("_r") >= 1.5)})
    sa, sb = F.array_distinct("_wa"), F.array_distinct("_wb")
    t = t.withColumns(
        {
            "_sort_a": _join(F.array_sort("_wa")),
            "_sort_b": _join(F.array_sort("_wb")),
            "_sect": _join(F.array_sort(F.array_intersect(sa, sb))),
            "_rest_a": _join(F.array_sort(F.array_except(sa, sb))),
            "_rest_b": _join(F.array_sort(F.array_except(sb, sa))),
        }
    )
    t = t.withColumns(
        {
            "_c_ab": F.trim(F.concat(c("_sect"), F.lit(" "), c("_rest_a"))),
            "_c_ba": F.trim(F.concat(c("_sect"), F.lit(" "), c("_rest_b"))),
        }
    )

    names = ["_pa", "_sort_a", "_sect", "_sect", "_c_ab"]
    others = ["_pb", "_sort_b", "_c_ab", "_c_ba", "_c_ba"]
    xs = F.array(*[c(x) for x in names])
    ys = F.array(*[c(y) for y in others])
    # One kernel call per row for every plain LCS the row needs (all five
    # when the lengths are close, the base pair only otherwise), and one for
    # the best-window LCS of the five pairs when they are not.
    t = t.withColumns(
        {
            "_L": lcs_pairs(
                F.when(c("_full"), xs).when(c("_part"), F.array(c("_pa"))),
                F.when(c("_full"), ys).when(c("_part"), F.array(c("_pb"))),
            ),
            "_W": best_window_pairs(F.when(c("_part"), xs), F.when(c("_part"), ys)),
        }
    )

    def ratio_at(i):
        x, y = c(names[i]), c(others[i])
        return ratio_from_lcs(F.length(x), F.length(y), c("_L")[i])

    def partial_at(i):
        x, y = c(names[i]), c(others[i])
        m = F.least(F.length(x), F.length(y))
        best = c("_W")[i]
        return F.when(m == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * (F.lit(1.0) - (F.lit(2) * m - F.lit(2) * best).cast("double") / (F.lit(2) * m).cast("double"))
        )

    full, part = c("_full"), c("_part")
    parts = {
        "_base": F.when(c("_usable"), ratio_at(0)),
        "_tsort": F.when(full, ratio_at(1)),
        "_t1": F.when(full, ratio_at(2)),
        "_t2": F.when(full, ratio_at(3)),
        "_t3": F.when(full, ratio_at(4)),
        "_p0": F.when(part, partial_at(0)),
        "_psort": F.when(part, partial_at(1)),
        "_p1": F.when(part, partial_at(2)),
        "_p2": F.when(part, partial_at(3)),
        "_p3": F.when(part, partial_at(4)),
    }
    t = t.withColumns(parts)
    p = F.when(c("_r") > 8, F.lit(0.6)).otherwise(F.lit(0.9))
    best_full = F.greatest(c("_base"), F.lit(0.95) * c("_tsort"), F.lit(0.95) * F.greatest("_t1", "_t2", "_t3"))
    best_part = F.greatest(
        c("_base"), p * c("_p0"), (F.lit(0.95) * p) * c("_psort"), (F.lit(0.95) * p) * F.greatest("_p1", "_p2", "_p3")
    )
    score = F.when(c("_full"), best_full).when(c("_part"), best_part)
    t = t.withColumn(out, F.when(c("_usable"), round_half_even(score)).otherwise(F.lit(0)))
    return t.drop(*[x for x in t.columns if x.startswith("_") and x not in df.columns])
