"""The fetcher with an injected transport (no network is used)."""

import os

from pyspark.sql import functions as F

from quarry.plans.payloads import fetch_services
from quarry.sources.http import fetch_json_payloads, urllib_get


def _transport(request, timeout):
    rid = request["request_id"]
    if rid == 3:
        raise TimeoutError("made up for the test: no answer")
    if rid == 2:
        return 503, "<html>unavailable</html>", "HTTP 503"
    return 200, '{"bitcoin":{"usd":%d}}' % rid, None


def test_fetch_lands_status_body_and_error(spark):
    requests = spark.range(1, 5).select(
        F.col("id").alias("request_id"),
        F.lit("https://prices.invalid/simple/price").alias("url"),
        F.create_map(F.lit("ids"), F.lit("bitcoin")).alias("params"),
    )
    rows = {r.payload_id: r for r in fetch_json_payloads(requests, transport=_transport, max_partitions=2).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1].status, rows[1].body, rows[1].error) == (200, '{"bitcoin":{"usd":1}}', None)
    assert (rows[2].status, rows[2].error) == (503, "HTTP 503")
    assert rows[3].status is None and rows[3].body is None and rows[3].error.startswith("TimeoutError")
    assert all(r.fetched_at is not None for r in rows.values())


def test_urllib_transport_reports_bad_urls():
    status, body, error = urllib_get({"url": "notascheme://x", "params": None}, 1.0)
    assert status is None and body is None and error


def test_responses_land_once_and_failed_price_requests_are_repeated(spark, tmp_path):
    calls = str(tmp_path / "calls")
    os.mkdir(calls)

    def flaky(request, timeout):
        """Made up for the test: answers by request, and the third at its second attempt only."""
        key = f"{request['url']}-{request['request_id']}-"
        before = sum(name.startswith(key) for name in os.listdir(calls))
        open(f"{calls}/{key}{before}", "w").close()
        if request["url"] == "roster":
            return (200, '{"number":1,"people":[{"craft":"X","name":"A"}]}', None) if request["request_id"] == 1 else (500, "down", "HTTP 500")
        good = '{"bitcoin":{"usd":1},"ethereum":{"usd":2}}'
        answers = {1: good, 2: "<html>", 3: good if before else None, 4: '{"status":"busy"}'}
        body = answers[request["request_id"]]
        return (200, body, None) if body else (None, None, "no answer")

    requests = lambda url, n: spark.range(1, n + 1).select(F.col("id").alias("request_id"), F.lit(url).alias("url"))
    run = lambda: {(r.service, r.payload_id): (r.status, r.error, r.results) for r in fetch_services(requests("prices", 4), requests("roster", 2), str(tmp_path / "root"), transport=flaky).collect()}
    first = run()
    assert first == {
        ("prices", 1): (200, None, 1),
        ("prices", 2): (200, None, 0),
        ("prices", 3): (200, None, 1),
        ("prices", 4): (200, None, 0),
        ("roster", 1): (200, None, 1),
        ("roster", 2): (500, "HTTP 500", 12),
    }
    count = lambda: {f"{url}-{i}": sum(name.startswith(f"{url}-{i}-") for name in os.listdir(calls)) for url, n in (("prices", 4), ("roster", 2)) for i in range(1, n + 1)}
    attempts = {"prices-1": 1, "prices-2": 3, "prices-3": 2, "prices-4": 1, "roster-1": 1, "roster-2": 1}
    assert count() == attempts
    # A rerun fetches and adds nothing.
    assert run() == first and count() == attempts
    assert spark.read.parquet(str(tmp_path / "root/landed/prices")).count() == 7
