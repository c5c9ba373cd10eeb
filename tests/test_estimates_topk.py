"""Jobs without an exact statement, checked against brute force or bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from namelink.plans import matching as pm
from namelink.plans.stages import RegistryStages
from namelink.sources.tables import Tables
from test_similarity import weighted


def test_top_k_equals_brute_force(spark, sf_small):
    st = RegistryStages(Tables(spark, sf_small))
    window = st.slice.select("agent_id", "searched_name", "orcid_id", "rank").collect()
    variants = {}
    for r in st.record_variants.select("orcid_id", "variants").collect():
        variants[r.orcid_id] = sorted(r.variants, key=lambda v: v.ord)
    choices = {}
    for w in window:
        for v in variants[w.orcid_id]:
            choices.setdefault(w.agent_id, []).append((w.rank, v.ord, w.orcid_id, v.name, weighted(w.searched_name, v.name)))
    want = set()
    for agent, cs in choices.items():
        cs.sort(key=lambda c: (-c[4], c[0], c[1]))
        for pos, c in enumerate(cs[:3], 1):
            want.add((agent, pos, c[2], c[3], c[4]))
    got = {tuple(r) for r in pm.match_top_k(spark, sf_small).collect()}
    assert got == want
