"""The link table that lookup answers keep current.  All names and answers are made up for the tests."""

from __future__ import annotations

import json
import shutil
from datetime import datetime

from handmade import agent, data_dir
from namelink.streaming import link_table as lt


def answer(response_id, agent_id, hour, *names, status=200):
    hits = [{"orcid-id": f"id-{n}", "given-names": n.split()[0], "family-names": n.split()[1]} for n in names]
    return {
        "response_id": response_id, "agent_id": agent_id, "searched_name": "Ann Oster", "http_status": status, "fetched_at": datetime(2024, 1, 1, hour),
        "body": json.dumps({"expanded-result": hits, "num-found": len(hits)}),
    }


def deliver(spark, folder, number, tmp_path, *answers):
    """Put one more file of answers into the streamed folder."""
    part = data_dir(spark, tmp_path / f"part{number}", lookup_response=list(answers))
    (file,) = (tmp_path / f"part{number}/lookup_response.parquet").glob("part-*.parquet")
    shutil.copy(file, f"{folder}/lookup_response.parquet/part-9{number}.parquet")
    return part


def links(df):
    return sorted((r.agent_id, r.target_name, r.match_confidence) for r in df.collect())


def test_rows_of_superseded_answers_are_replaced(spark, tmp_path):
    kept = {"agent_id": 1, "full_name": "Old", "target_name": "Anna Oster", "best_match_source_field": "x", "orcid_id": None, "match_confidence": "71"}
    folder = data_dir(spark, tmp_path / "in", agent=[agent(1, "Ann", "Oster"), agent(2, "Ann", "Oster"), agent(3, "Dr", "Oster")], target_link=[kept])
    out = str(tmp_path / "out")

    def run():
        return links(lt.link_table_stream(spark, folder, out, buckets=4))

    first = answer(10, 1, 5, "Ann Oster", "Anna Oster", "Zoe Quist")
    deliver(spark, folder, 1, tmp_path, first, answer(11, 2, 5, "Ann Oster"), answer(12, 3, 5, "Ann Oster"))
    start = [(1, "Ann Oster", "100"), (1, "Anna Oster", "71"), (2, "Ann Oster", "100")]
    assert run() == start  # agent 3 is screened out, and the stored row stays as it is
    deliver(spark, folder, 2, tmp_path, first, answer(9, 2, 4, "Anne Oster"))  # a repeated and an older answer
    assert run() == start
    assert spark.read.parquet(f"{out}/commits").count() == 2  # nothing was written for them
    deliver(spark, folder, 3, tmp_path, answer(13, 1, 6, "Anne Oster"), answer(14, 2, 6, status=500))
    assert run() == [(1, "Anna Oster", "71"), (1, "Anne Oster", "95")]
    assert links(lt.link_table(spark, out)) == run()  # readable without the stream, and a restart changes nothing


def test_a_repeated_batch_replaces_its_own_files(spark, tmp_path):
    folder = data_dir(spark, tmp_path / "in", lookup_response=[answer(1, 1, 5, "Ann Oster"), answer(2, 1, 6, "Anne Oster")])
    out = str(tmp_path / "out")
    rows = spark.read.parquet(f"{folder}/lookup_response.parquet")
    existing = spark.read.parquet(f"{folder}/target_link.parquet")
    existing.write.parquet(f"{out}/start")
    lt.apply_answers(rows.where("response_id = 1"), existing, out, 0, 4)
    for _ in range(2):
        lt.apply_answers(rows, existing, out, 1, 4)
        assert links(lt.link_table(spark, out)) == [(1, "Anne Oster", "95")]
