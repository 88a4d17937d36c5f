"""Fetch JSON responses over HTTP for a table of requests, inside Spark tasks."""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import try_read

RESPONSE_SCHEMA = "payload_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING, error STRING"


def urllib_get(request: dict, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``request['url']`` with query ``request['params']``; returns ``(status, body, error)``.

    Non-2xx responses keep their status and body with ``error = 'HTTP <status>'``; transport
    failures give a NULL status and body and the error text.
    """
    url = request["url"]
    params = request.get("params")
    if params:
        url = f"{url}?{urllib.parse.urlencode(sorted(dict(params).items()))}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, body, f"HTTP {e.code}"
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def fetch_json_payloads(
    requests: DataFrame,
    transport=urllib_get,
    timeout: float = 10.0,
    max_partitions: int = 16,
) -> DataFrame:
    """Fetch every request and land ``(payload_id, fetched_at, status, body, error)``.

    ``requests`` holds ``request_id`` (becomes ``payload_id``), ``url`` and optionally
    ``params`` (a map), plus any columns a custom ``transport`` needs. Requests are spread
    over ``max_partitions`` tasks, which caps the concurrent load on the service; each task calls
    the transport with a timeout, one GET per row. Spark may rerun a task, so only
    idempotent GETs belong here, and the landed result should be stored before parsing.
    A transport that raises is recorded as a row with NULL status and body and the error.
    """
    n = max(1, max_partitions)

    def fetch(batches):
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                try:
                    status, body, error = transport(req, timeout)
                except Exception as e:
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                out.append(
                    {
                        "payload_id": req["request_id"],
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                        "status": status,
                        "body": body,
                        "error": error,
                    }
                )
            frame = pd.DataFrame(out, columns=["payload_id", "fetched_at", "status", "body", "error"])
            yield frame.astype({"status": "Int32"})

    return requests.repartition(n).mapInPandas(fetch, RESPONSE_SCHEMA)


def landed_responses(store: DataFrame) -> DataFrame:
    """One response for each request of a store, that of its last attempt."""
    last = F.max_by(F.struct("fetched_at", "status", "body", "error"), "attempt").alias("last")
    return store.groupBy("payload_id").agg(last, F.max("attempt").alias("attempts")).select("payload_id", "last.*", "attempts")


def fetch_and_land(requests: DataFrame, folder: str, good: Column, retries: int = 0, **fetching) -> DataFrame:
    """Fetch every request and land its response in the store at ``folder``; return :func:`landed_responses`.

    Each round of attempts is stored before anything is read from it. Requests whose response isn't
    ``good`` (a condition on its columns) are tried up to ``retries`` more times. The store itself
    tells what is left to do, so a run that failed goes on where it stopped, and a rerun of answered
    requests fetches nothing. Other arguments go to :func:`fetch_json_payloads`.
    """
    spark = requests.sparkSession
    for attempt in range(1, retries + 2):
        store = try_read(spark, folder)
        left = requests
        if store:
            settled = landed_responses(store).where(F.coalesce(good, F.lit(False)) | (F.col("attempts") >= attempt))
            left = requests.join(settled.select(F.col("payload_id").alias("request_id")), "request_id", "left_anti")
        if left.isEmpty():
            continue
        fetch_json_payloads(left, **fetching).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(folder)
    return landed_responses(try_read(spark, folder) or spark.createDataFrame([], f"{RESPONSE_SCHEMA}, attempt INT")).drop("attempts")
