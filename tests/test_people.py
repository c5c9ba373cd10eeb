"""Attributions, team members, initials, registry changes and match probabilities.  All names are made up for the tests."""

from __future__ import annotations

import glob
from datetime import datetime

import numpy as np

from handmade import agent, data_dir, record, role
from namelink.operators import candidates as cand
from namelink.operators.assignment import settled
from namelink.operators.sinks import save_stage
from namelink.plans import collecting


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_events_are_credited_to_registry_ids(spark, tmp_path):
    folder = data_dir(
        spark, tmp_path / "in",
        agent=[agent(1, "Ann", "Oster"), agent(2, "Ann", "Oster"), agent(3, "Bo", "Marden"), agent(4, "Zed", "Nobody")],
        registry_record=[record("a", "Ann", "Oster"), record("b", "Bo", "Marden"), record("c", "Bo", "Marden")],
        collector=[role(7, 1, 2), role(7, 2, 1, True), role(7, 1, 5, False), role(8, 1), role(8, 3), role(9, 3), role(9, 4), role(9, 99)],
    )
    found = collecting.event_attributions(spark, folder, str(tmp_path / "out"))
    assert rows(found, "collecting_event_id", "orcid_id", "roles", "order_number", "is_primary") == [(7, "a", 3, 1, True), (8, "a", 1, 0, False)]
    ambiguous = spark.read.parquet(str(tmp_path / "out/ambiguous"))
    assert rows(ambiguous, "agent_id", "orcid_ids") == [(3, ["b", "c"])]


def test_every_role_of_a_prolific_collector_counts(spark, tmp_path):
    folder = data_dir(
        spark, tmp_path / "in", agent=[agent(1, "Ann", "Oster")], registry_record=[record("a", "Ann", "Oster")], collector=[role(k % 100, 1, k) for k in range(3000)]
    )
    found = collecting.event_attributions(spark, folder)
    assert rows(found, "collecting_event_id", "roles", "order_number") == [(k, 30, k) for k in range(100)]


def test_initials_meet_namesakes_with_shared_partners(spark, tmp_path):
    folder = data_dir(
        spark, tmp_path / "in",
        agent=[agent(1, "A.", "Oster"), agent(2, "ann", "OSTER"), agent(3, "Bo", "Oster"), agent(4, "Al", "Oster"), agent(5, "A", "van Oster")],
        collector=[role(1, 1), role(1, 8), role(1, 8), role(2, 1), role(2, 8), role(2, 9), role(3, 2), role(3, 8), role(3, 9), role(4, 3), role(4, 8), role(5, 4), role(6, 5), role(6, 2)],
    )
    # Agent 5 met agent 2 only, who isn't a partner of their own.
    assert rows(collecting.resolve_initials(spark, folder), "initial_agent_id", "agent_id", "shared_partners") == [(1, 2, 2)]


def test_surnames_one_change_away(spark):
    keys = ["marden", "mardne", "marsden", "mardin", "madren", "maren", "mardens", "marde", "nedram", "mrdena", "a", "b", "ab", "ba", "abc", "aab"]
    df = spark.createDataFrame([(k,) for k in keys], "block_key string")

    def close(a, b):
        edits = {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in ("", *"abcdeimnrs")}
        return a != b and b in edits | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}

    assert rows(cand.near_keys(df, df), "near_key", "block_key") == sorted((a, b) for a in keys for b in keys if close(a, b))


def plainly_settled(claims):
    """Grant claims one at a time."""
    claims, granted = list(claims), []
    while True:
        rivals = lambda c: [d for d in claims if d != c and (d[0] == c[0] or d[1] == c[1])]
        win = next((c for c in claims if all(c[2] > d[2] for d in rivals(c))), None)
        if win is None:
            return sorted(granted), sorted(claims)
        granted.append(win)
        claims = [c for c in claims if c[0] != win[0] and c[1] != win[1]]


def test_claims_are_settled_together(spark, tmp_path):
    rng = np.random.default_rng(4)
    pairs = sorted({(int(a), f"id{b}") for a, b in rng.integers(0, 40, (150, 2))})
    chain = [(100 + i // 2, f"chain{(i + 1) // 2}", 100 - i) for i in range(12)]
    for k, claims in enumerate(([(1, "x", 100), (1, "y", 80), (2, "x", 90), (2, "z", 75)], [(*p, int(rng.integers(70, 101))) for p in pairs] + chain, [])):
        df = spark.createDataFrame(claims, "person_id long, orcid_id string, match_confidence int")
        granted, undecided = settled(df, lambda df, name: save_stage(df, f"{tmp_path}/{k}/{name}"))
        assert (rows(granted, "*"), rows(undecided, "*")) == plainly_settled(claims)
