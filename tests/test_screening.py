"""Extraction, punctuation stripping, screens and search strings on edge rows.

All names below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from namelink import schemas
from namelink.operators import extract as ex
from namelink.operators import screening as scr

T0 = datetime(2024, 1, 1)

# (agent_id, first, middle, last, expected outcome, expected searched name)
EDGE = [
    (1, "Alice", None, "Marden", "kept", "Alice Marden"),
    (2, "Alice", "", "Marden", "kept", "Alice Marden"),
    (3, "Alice", "M.", "Marden", "kept", "Alice M Marden"),
    (4, None, None, "Marden", "dropped", None),
    (5, "  ", None, "Marden", "dropped", None),
    (6, "Alice2", None, "Marden", "dropped", None),
    (7, "Alice", None, None, "dropped", None),
    (8, "Dr", None, "Marden", "dropped", None),
    (9, "Dr.", None, "Marden", "title", None),
    (10, "Dr. Alice", None, "Marden", "kept", "Dr Alice Marden"),
    (11, "Mr", None, "Marden", "kept", "Mr Marden"),
    (12, "Alice & Bruno", None, "Marden", "kept", "Alice  Bruno Marden"),
    (13, " and ", None, "Marden", "team", None),
    (14, "&", None, "Marden", "kept", "Marden"),
    (15, "University", None, "Press", "institution", None),
    (16, "Kes", None, "University", "kept", "Kes University"),
    (17, "J.", None, "Marden", "short_name", None),
    (18, "Alice", None, "X", "short_name", None),
    (19, "J.R.", None, "O'Neil", "kept", "JR ONeil"),
    (20, "José", None, "Novak", "kept", "Jos Novak"),
    (21, "Bø", None, "Novak", "short_name", None),
    (22, "College", None, "X", "institution", None),
    (23, "DR ", None, "Marden", "dropped", None),
    (24, "\t", None, "Marden", "short_name", None),
]


@pytest.fixture(scope="module")
def agents(spark):
    rows = [(i, f, m, l, None, 1, None, T0) for i, f, m, l, _, _ in EDGE]
    raw = spark.createDataFrame(rows, schemas.AGENT)
    roles = spark.createDataFrame([(1, 1, 0, True, T0), (1, 99, 1, None, T0)], schemas.COLLECTOR)
    return raw, roles


def test_extract_filters_and_screens(agents):
    raw, roles = agents
    extracted = ex.extract(raw, roles)
    screened = scr.screen_cascade(scr.strip_names(extracted))
    got = {r.agent_id: r.failure_point or "kept" for r in screened.collect()}
    for i, *_rest in EDGE:
        want = _rest[3]
        assert got.get(i, "dropped") == want, i
    named = {r.agent_id: r.searched_name for r in scr.with_search_string(scr.kept(screened)).collect()}
    for i, *_rest in EDGE:
        if _rest[3] == "kept":
            assert named[i] == _rest[4], i


def test_kept_plus_rejected_equals_input(agents):
    raw, roles = agents
    extracted = ex.extract(raw, roles)
    screened = scr.screen_cascade(scr.strip_names(extracted))
    assert screened.count() == extracted.count()
    assert scr.kept(screened).count() + scr.rejected(screened).count() == extracted.count()


def test_screen_result_does_not_depend_on_partitions(agents):
    raw, roles = agents
    one = scr.screen_cascade(scr.strip_names(ex.extract(raw.coalesce(1), roles))).collect()
    many = scr.screen_cascade(scr.strip_names(ex.extract(raw.repartition(7), roles))).collect()
    assert sorted(one) == sorted(many)


def test_role_only_keeps_collectors(agents):
    raw, roles = agents
    ids = {r.agent_id for r in ex.extract(raw, roles, role_only=True).collect()}
    assert ids == {1}


def test_token_modes(spark):
    rows = [
        (1, "Alice & Bruno", None, "Marden"),
        (2, "Ann AND Ole", None, "Marden"),
        (3, "Andrea", None, "Sandy"),
        (4, "Kes", None, "University"),
        (5, "Ana", "of", "Universitypark"),
    ]
    df = spark.createDataFrame(rows, "agent_id long, first_name string, middle_name string, last_name string")
    df = df.withColumn("title", F.lit(None).cast("string")).withColumn("raw_first_name", F.col("first_name"))
    out = scr.screen_cascade(scr.strip_names(df), raw_first="raw_first_name", team_mode="token", institution_mode="token")
    got = {r.agent_id: r.failure_point for r in out.collect()}
    assert got == {1: "team", 2: "team", 3: None, 4: "institution", 5: None}


def test_unicode_strip_keeps_letters(spark):
    df = spark.createDataFrame([(1, "José", "明", "O'Neil", "Dr.")], "agent_id long, first_name string, middle_name string, last_name string, title string")
    r = scr.strip_names(df, unicode=True).first()
    assert (r.first_name, r.middle_name, r.last_name, r.title) == ("José", "明", "ONeil", "Dr.")


def test_format_and_ampersand(spark):
    df = spark.createDataFrame(
        [(1, "  'anna   maria' ", "A&B", '"VAN der"'), (2, None, "", "o'neil")],
        "agent_id long, first_name string, middle_name string, last_name string",
    ).withColumn("title", F.lit(None).cast("string"))
    f = {r.agent_id: (r.first_name, r.middle_name, r.last_name) for r in scr.format_names(df).collect()}
    assert f[1] == ("Anna Maria", "A&b", "Van Der")
    assert f[2] == (None, "", "O'neil")
    twice = {r.agent_id: (r.first_name, r.middle_name, r.last_name) for r in scr.format_names(scr.format_names(df)).collect()}
    assert twice == f
    amp = scr.spell_ampersand(df.withColumn("first_name", F.lit("A & B&C")))
    assert amp.first().first_name == "A and BandC"


def test_deep_pages_equal_sorted_slices(spark, sf_small):
    from namelink.sources.tables import Tables

    t = Tables(spark, sf_small)
    agents = ex.extract(t.agent, t.collector)
    ids = sorted(r.agent_id for r in agents.select("agent_id").collect())
    for id_range in (7, 64, 1 << 16):
        pages = [[r.agent_id for r in ex.page(agents, at, 90, id_range).collect()] for at in range(0, len(ids) + 90, 90)]
        assert [x for page in pages for x in page] == ids
        assert all(len(page) == 90 for page in pages[: len(ids) // 90])
