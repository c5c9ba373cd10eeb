"""Registry versions, variants, id checks and the blocked candidate join.

Registry rows below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from namelink import schemas
from namelink.operators import candidates as cand
from namelink.operators import registry as reg
from namelink.plans.stages import RegistryStages
from namelink.sources.tables import Tables

T1, T2 = datetime(2020, 1, 1), datetime(2021, 1, 1)


def test_latest_version_and_variants(spark):
    rows = [
        ("0000-0001-0000-0001", "Alice", "Marden", None, ["", "Alice M Marden", None], [], T1),
        ("0000-0001-0000-0001", "Alicia", "Marden", "A. Marden", None, None, T2),
        ("0000-0001-0000-0001", "Alicia", "Marden", "A. Marden", None, None, T2),
        ("0000-0002-0000-0002", None, None, "", ["X"], None, T1),
    ]
    df = spark.createDataFrame(rows, schemas.REGISTRY_RECORD)
    latest = {r.orcid_id: r for r in reg.latest_version(df).collect()}
    assert len(latest) == 2 and latest["0000-0001-0000-0001"].given_names == "Alicia"
    v = sorted((r.orcid_id, r.ord, r.field, r.name) for r in reg.variants(reg.latest_version(df)).collect())
    assert v == [
        ("0000-0001-0000-0001", 0, "full_name", "Alicia Marden"),
        ("0000-0001-0000-0001", 1, "credit_names", "A. Marden"),
        ("0000-0002-0000-0002", 0, "full_name", ""),
        ("0000-0002-0000-0002", 1, "credit_names", ""),
        ("0000-0002-0000-0002", 2, "other_names_0", "X"),
    ]
    old = reg.variants(df.where(F.col("last_modified") == T1).limit(1))
    labels = [r.field for r in old.orderBy("ord").collect()]
    assert labels == ["full_name", "other_names_1"]


def test_orcid_check_character(spark):
    ids = [
        ("0000-0002-1825-0097", True),
        ("0000-0001-5109-3700", True),
        ("0000-0002-1694-233X", True),
        ("0000-0002-1694-233x", False),
        (" 0000-0002-1825-0097", False),
        ("0000-0002-1825-0098", False),
        ("0000-0002-1825-009", False),
        ("abcd-0002-1825-0097", False),
    ]
    df = spark.createDataFrame([(i, None, None, None, None, None, T1) for i, _ in ids], schemas.REGISTRY_RECORD)
    got = {r.orcid_id: r.valid for r in reg.id_check(df).collect()}
    assert got == dict(ids)


def brute_force_slice(pairs, start, rows):
    w = Window.partitionBy("agent_id").orderBy(F.col("relevance").desc(), F.col("orcid_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") > start) & (F.col("rank") <= start + rows))


def test_hot_blocks_cut_on_both_sides_give_the_same_pairs(spark, sf_small):
    st = RegistryStages(Tables(spark, sf_small))
    plain = cand.blocked_pairs(st.agent_keys, st.record_keys)
    cols = ["agent_id", "orcid_id", "relevance"]
    cut = cand.blocked_pairs(st.agent_keys, st.record_keys, pairs_per_task=5)
    assert sorted(plain.select(cols).collect()) == sorted(cut.select(cols).collect())
    for start, rows in ((0, 6), (4, 6), (0, 1)):
        want = brute_force_slice(plain, start, rows).select(*cols, F.col("rank").cast("int")).collect()
        for per_task in (5, 10**9):
            got = cand.sliced(st.agent_keys, st.record_keys, start, rows, per_task)
            assert sorted(got.select(*cols, "rank").collect()) == sorted(want)


def test_hot_block_copies_few_rows(spark):
    left = spark.range(400).selectExpr("id as l", "'k' as key")
    right = spark.range(900).selectExpr("id as r", "'k' as key")
    both = cand.salted_pairs(left, right, ["key"], ("l", "r"), pairs_per_task=3600)
    assert both.count() == both.distinct().count() == 400 * 900
    copies = both.groupBy(F.spark_partition_id()).agg(F.countDistinct("l"), F.countDistinct("r")).collect()
    assert sum(a for _, a, _ in copies) <= 400 * 20 and sum(b for _, _, b in copies) <= 900 * 20


def test_pair_count_equals_block_profile(spark, sf_small):
    st = RegistryStages(Tables(spark, sf_small))
    total = st.block_sizes.agg(F.sum("pairs")).first()[0]
    assert total == st.blocked.count()


def test_no_cartesian_product_or_row_python(spark, sf_small):
    st = RegistryStages(Tables(spark, sf_small))
    plan = st.match_records._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    screen_plan = st.screened._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in screen_plan
    assert "PushedFilters: [" in screen_plan and "IsNotNull(first_name)" in screen_plan


def test_id_check_quarantines_exactly_the_invalid_ids(spark, sf_small):
    import os
    import tempfile

    from namelink.plans.registry import registry_id_check

    path = os.path.join(tempfile.mkdtemp(), "quarantine")
    checked = registry_id_check(spark, sf_small, quarantine_dir=path)
    invalid = {r.orcid_id for r in checked.where(~F.col("valid")).collect()}
    assert invalid == {r.orcid_id for r in spark.read.parquet(path).collect()}
    assert checked.count() == checked.select("orcid_id").distinct().count()


def joined_rows(df):
    """Rows that all joins of ``df`` put out while it is collected."""
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if "Join" in node.nodeName():
            rows += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_window_needs_no_list_of_all_pairs(spark):
    agents = spark.range(400).selectExpr("id as agent_id", "'lee' as block_key", "array(concat('a', id), 'lee') as tokens")
    records = spark.range(500).selectExpr("cast(id as string) as orcid_id", "'lee' as block_key", "array(concat('a', id), 'lee') as tokens")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert joined_rows(cand.sliced(agents, records)) < 5000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_window_of_names_with_many_words(spark):
    words = [["lee", "ann"], ["lee", "ann", "bo", "cy"], ["ann", "bo"], ["lee"], ["lee", "bo", "cy", "di", "ed"], ["cy"]]
    agents = spark.createDataFrame([(i, "lee", w) for i, w in enumerate(words)], "agent_id long, block_key string, tokens array<string>")
    records = agents.selectExpr("concat('r', 9 - agent_id) as orcid_id", "block_key", "tokens")
    want = brute_force_slice(cand.blocked_pairs(agents, records), 1, 3).select("agent_id", "orcid_id", "relevance", F.col("rank").cast("int")).collect()
    for most_words in (0, 2, 10):
        assert sorted(cand.sliced(agents, records, 1, 3, most_words=most_words).collect()) == sorted(want)


def test_word_sets_do_not_pass_through_the_driver(spark):
    agents = spark.createDataFrame([(1, "lee", ["lee", "ann"])], "agent_id long, block_key string, tokens array<string>")
    records = agents.selectExpr("concat('r', agent_id) as orcid_id", "block_key", "tokens")
    plan = cand.sliced(agents, records)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_all_pairs_are_ranked_without_a_shuffle_of_pairs(spark):
    agents = spark.range(400).selectExpr("id as agent_id", "'lee' as block_key", "array(concat('a', id), 'lee') as tokens")
    records = spark.range(500).selectExpr("cast(id as string) as orcid_id", "'lee' as block_key", "array(concat('a', id), 'lee') as tokens")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = cand.ranked_pairs(agents, records)
        assert joined_rows(ranked) < 5000 and ranked.count() == 400 * 500
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        assert plan.lstrip().startswith("MapInArrow")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_ranks_of_all_pairs_when_blocks_are_cut(spark):
    words = [["lee", "ann"], ["lee", "ann", "bo", "cy"], ["ann", "bo"], ["lee"], ["lee", "bo", "cy", "di", "ed"], ["cy"], []]
    rows = [(i, key, w) for i, (key, w) in enumerate((k, w) for k in ("lee", "li") for w in words)] + [(20, "alone", ["ann"])]
    agents = spark.createDataFrame(rows, "agent_id long, block_key string, tokens array<string>")
    records = agents.where("agent_id < 11").selectExpr("concat('r', 30 - agent_id) as orcid_id", "block_key", "tokens")
    want = brute_force_slice(cand.blocked_pairs(agents, records), 0, 100).select("agent_id", "orcid_id", "relevance", F.col("rank").cast("int")).collect()
    assert len(want) == 7 * 7 + 7 * 4
    for pairs, held in ((10**9, 10**9), (3, 10**9), (10**9, 3), (2, 1)):
        assert sorted(cand.ranked_pairs(agents, records, pairs, held).collect()) == sorted(want)
