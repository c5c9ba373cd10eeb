"""Data folders with a few rows for one test."""

from __future__ import annotations

from datetime import datetime

from namelink import schemas

TIME = datetime(2024, 5, 1)


def data_dir(spark, path, **tables) -> str:
    """Write ``tables`` (name -> rows as dictionaries) under ``path``; others are empty and missing columns null or a default."""
    defaults = {"agent_type": 1, "modified_at": TIME, "last_modified": TIME, "fetched_at": TIME, "ingested_at": TIME, "order_number": 0, "attempt": 1, "service": "orcid"}
    for name, schema in schemas.SOURCE_TABLES.items():
        rows = [tuple(row.get(c, defaults.get(c)) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def agent(agent_id, first, last, middle=None):
    return {"agent_id": agent_id, "first_name": first, "middle_initial": middle, "last_name": last}


def record(orcid_id, given, family, **more):
    return {"orcid_id": orcid_id, "given_names": given, "family_names": family, **more}


def role(event, agent_id, order=0, primary=None):
    return {"collecting_event_id": event, "agent_id": agent_id, "order_number": order, "is_primary": primary}
