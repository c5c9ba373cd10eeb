"""Rate-limited lookups against a remote name search, as a Spark job.

Each distinct searched name is requested once: the distinct names are spread
over ``partitions`` tasks and every task calls the service at its share of the
total rate, with a timeout and bounded retries.  The answers are saved once in
the checkpoint folder before anything reads them, so later actions and task
retries downstream never repeat a call; then they are joined back so every
agent gets one answer row.

The transport is a plain function ``url -> (status, body)`` supplied by the
caller (``None`` status for a transport failure).  Credentials stay inside the
transport; they never appear in a column, a plan or a log.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

Transport = Callable[[str], "tuple[int | None, str | None]"]

ANSWER = StructType(
    [
        StructField("searched_name", StringType(), True),
        StructField("url", StringType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("error_code", StringType(), True),
        StructField("attempt", IntegerType(), False),
        StructField("fetched_at", TimestampType(), False),
    ]
)

RETRY_STATUSES = (429, 500, 502, 503, 504)


def http_transport(timeout: float = 10.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport over HTTPS using the standard library."""
    hdrs = dict(headers or {})

    def call(url: str):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, headers={"Accept": "application/json", **hdrs})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except Exception:
            return None, None

    return call


def _caller(transport: Transport, interval: float, max_attempts: int, backoff: float):
    def call_batches(batches):
        last = 0.0
        for pdf in batches:
            out = []
            for name, url in zip(pdf["searched_name"], pdf["url"]):
                attempt = 0
                while True:
                    attempt += 1
                    wait = last + interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    status, body = transport(url)
                    if status not in RETRY_STATUSES and status is not None or attempt >= max_attempts:
                        break
                    time.sleep(backoff * attempt)
                code = None if status == 200 else ("unknown_error" if status is None else str(status))
                out.append((name, url, status, body, code, attempt, datetime.now(timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=[f.name for f in ANSWER.fields]).astype({"http_status": "Int32"})

    return call_batches


def call_service(
    requests: DataFrame,
    transport: Transport,
    save: Callable[[DataFrame], DataFrame],
    rate_per_second: float = 24.0,
    partitions: int = 4,
    max_attempts: int = 3,
    backoff: float = 1.0,
) -> DataFrame:
    """One answer per distinct (searched_name, url), saved once by ``save``.

    ``requests`` needs ``searched_name`` and ``url``.  The total rate is split
    evenly over ``partitions`` tasks, so the service sees at most
    ``rate_per_second`` calls per second whatever the cluster size.
    """
    interval = partitions / rate_per_second
    distinct = requests.select("searched_name", "url").distinct().repartition(partitions, "searched_name")
    answers = distinct.mapInPandas(_caller(transport, interval, max_attempts, backoff), ANSWER)
    return save(answers)


def answers_per_agent(requests: DataFrame, answers: DataFrame, service: str) -> DataFrame:
    """Join saved answers back to every requesting agent."""
    return requests.select("agent_id", "searched_name", "url").join(answers.drop("searched_name"), "url").select(
        "agent_id",
        F.lit(service).alias("service"),
        "searched_name",
        "http_status",
        "body",
        "error_code",
        "attempt",
        "fetched_at",
    )
