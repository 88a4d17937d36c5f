"""Hand-sized cases for the edge semantics of each job."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import market as mk
from quarry.operators import payments as ops
from quarry.operators import price_payloads as pp
from quarry.operators import roster as ro
from quarry.session import new_run_folder
from quarry.sources import files

USERS = "cpf STRING, city STRING, country STRING, first_name STRING, last_name STRING, date_birth DATE"
PAYMENTS = "cpf STRING, order_id BIGINT, amount DOUBLE, status STRING"


@pytest.fixture
def summary_inputs(spark):
    users = spark.createDataFrame(
        [
            ("1", "Recife", "Brazil", None, None, None),
            ("2", "Singapore", "Singapore", None, None, None),
            ("3", None, "Brazil", None, None, None),
            ("4", "Lima", "Peru", None, None, None),
            ("5", "Oslo", "Norway", None, None, None),
            (None, "Quito", "Ecuador", None, None, None),
        ],
        USERS,
    )
    payments = spark.createDataFrame(
        [
            ("1", 10, 10.0, "paid"),
            ("1", 10, 20.0, "paid"),
            ("1", 11, float("nan"), "paid"),
            ("2", 12, 5.0, "paid"),
            ("3", 13, 60.0, "paid"),
            ("4", None, None, "paid"),
            ("9", 14, 99.0, "paid"),
            (None, 15, 99.0, "paid"),
        ],
        PAYMENTS,
    )
    return users, payments


EXPECTED_SUMMARY = {
    ("Recife", 3, None, None),
    ("Singapore", 1, "Singapore", 5.0),
    ("Lima", 0, None, None),
    (None, None, "Brazil", 30.0),
    (None, None, "Peru", None),
}


def test_summary_from_tables(summary_inputs):
    users, payments = summary_inputs
    assert ops.join_users_payments(users, payments).count() == 6
    got = {tuple(r) for r in ops.summarize(ops.joined_totals(users, payments)).collect()}
    assert got == EXPECTED_SUMMARY


def test_summary_from_joined_rows(summary_inputs):
    users, payments = summary_inputs
    joined = ops.join_users_payments(users, payments)
    got = {tuple(r) for r in ops.summarize(ops.totals_of_joined_rows(joined)).collect()}
    assert got == EXPECTED_SUMMARY


def test_summary_does_not_depend_on_partitioning(summary_inputs):
    users, payments = summary_inputs
    got = {tuple(r) for r in ops.summarize(ops.joined_totals(users.repartition(5), payments.repartition(7))).collect()}
    assert got == EXPECTED_SUMMARY


def test_require_columns_names_every_missing_column(summary_inputs):
    users, _ = summary_inputs
    with pytest.raises(ValueError, match="amount, order_id"):
        ops.require_columns(users)
    df = users.withColumn("amount", F.lit(1.0)).withColumn("order_id", F.lit(1))
    assert ops.require_columns(df) is df
    with pytest.raises(ValueError, match="city"):
        ops.require_columns(df.withColumnRenamed("city", "City"))


PAYLOADS = "payload_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING, error STRING"
MIDNIGHT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_price_extraction_and_snapshot(spark):
    rows = [
        (1, MIDNIGHT, 200, '{"bitcoin":{"usd":60000},"ethereum":{"usd":3000.5}}', None),
        (2, MIDNIGHT + dt.timedelta(milliseconds=500), 200, '{"bitcoin":{"usd":1}}', None),
        (3, MIDNIGHT, 200, '{"ethereum":{"usd":null},"bitcoin":{"usd":2,"eur":1}}', None),
        # made up for the test: a rate-limit error object and a truncated body
        (4, MIDNIGHT, 429, '{"status":{"error_code":429}}', "HTTP 429"),
        (5, MIDNIGHT, 200, '{"bitcoin":{"usd":1},"ethereum":', None),
        (6, MIDNIGHT, None, None, "timeout"),
        (7, MIDNIGHT, 200, '{"bitcoin":{"usd":"12"},"ethereum":{"usd":1}}', None),
    ]
    payloads = spark.createDataFrame(rows + rows[:1], PAYLOADS)
    ex = {r.payload_id: r for r in pp.extract_prices(payloads).collect()}
    assert len(ex) == 7
    assert (ex[1].valid, ex[1].btc_usd, ex[1].eth_usd) == (True, 60000.0, 3000.5)
    assert (ex[2].valid, ex[2].reason) == (False, "missing_key")
    assert (ex[3].valid, ex[3].btc_usd, ex[3].eth_usd) == (True, 2.0, None)
    assert ex[4].reason == "missing_key"
    assert ex[5].reason == "not_json"
    assert ex[6].reason == "no_body"
    assert ex[7].reason == "missing_key"
    snaps = {r.payload_id: r for r in pp.price_snapshots(pp.extract_prices(payloads)).collect()}
    assert snaps[1].timestamp == "2024-01-01T00:00:00"
    assert snaps[1].prices == {"BTC": 60000.0, "ETH": 3000.5}
    stamps = {r.payload_id: r.timestamp for r in pp.stamp_iso_timestamp(payloads).collect()}
    assert stamps[2] == "2024-01-01T00:00:00.500000"
    lines = {(r.payload_id, r.line_no): r.line for r in pp.price_report_lines(pp.price_snapshots(pp.extract_prices(payloads))).collect()}
    assert lines[(1, 1)] == "Timestamp: 2024-01-01T00:00:00"
    assert lines[(1, 2)] == 'Crypto Prices: {"BTC":60000.0,"ETH":3000.5}'
    assert lines[(3, 2)] == 'Crypto Prices: {"BTC":2.0,"ETH":null}'


def test_roster_fallback_and_messages(spark):
    rows = [
        (1, MIDNIGHT, 500, '{"number":1,"people":[{"craft":"X","name":"A"}]}', "HTTP 500"),
        (2, MIDNIGHT, 200, "not json", None),
        (3, MIDNIGHT, 200, '{"number":2}', None),
        (4, MIDNIGHT, 200, '{"number":0,"people":[]}', None),
        (5, MIDNIGHT, 200, '{"number":5,"people":[{"craft":"X","name":"A"}]}', None),
        (6, MIDNIGHT, 200, '{"number":null,"people":[]}', None),
    ]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    fb = {r.payload_id: r for r in ro.payload_fallback(ro.parse_roster(payloads)).collect()}
    for pid in (1, 2, 3, 6):
        assert fb[pid].used_fallback and fb[pid].number == 12 and len(fb[pid].people) == 12
    assert not fb[4].used_fallback and fb[4].number == 0 and fb[4].people == []
    assert not fb[5].used_fallback and fb[5].number == 5
    items = ro.format_messages(ro.explode_roster(ro.payload_fallback(ro.parse_roster(payloads)), "Hi"))
    msgs = {(r.payload_id, r.position): r.message for r in items.collect()}
    assert msgs[(5, 0)] == "A is currently in space flying on the X! Hi"
    assert not any(pid == 4 for pid, _ in msgs)
    assert sum(1 for pid, _ in msgs if pid == 1) == 12
    assert msgs[(1, 9)] == "Li Guangsu is currently in space flying on the Tiangong! Hi"


def test_volatility_alert_is_case_sensitive(spark):
    df = spark.createDataFrame([("BTC high volatility",), ("High Volatility",), ("",), (None,)], "trend STRING")
    got = [r[0] for r in df.select(mk.volatility_alert(F.col("trend"))).collect()]
    assert got == ["Triggering volatility alert", "No alert", "No alert", "No alert"]


def test_clean_keeps_earlier_valid_row_when_correction_is_invalid(spark):
    ts = dt.datetime(2025, 1, 1, 12)
    prices = spark.createDataFrame(
        [("BTC", ts, 10.0, 1), ("BTC", ts, float("nan"), 2), ("BTC", ts, -1.0, 3), ("btc", ts, 5.0, 4), ("ETH", ts, 3.0, 5), ("ETH", ts, 4.0, 6)],
        "symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, seq BIGINT",
    )
    volumes = spark.createDataFrame(
        [("BTC", ts, 0, 1), ("ETH", ts, 7, 5), ("ETH", ts, -1, 6)],
        "symbol STRING, ts TIMESTAMP_NTZ, volume BIGINT, seq BIGINT",
    )
    got = sorted(tuple(r) for r in mk.clean_market_data(prices, volumes).collect())
    assert got == [("BTC", ts, 10.0, 0), ("ETH", ts, 4.0, 7)]


def test_trends_and_volatility(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 5)]
    closes = [100.0, 110.0, 99.0, 99.0]
    bars = spark.createDataFrame([("BTC", d, c) for d, c in zip(days, closes)], "symbol STRING, day DATE, close DOUBLE")
    rows = {r.day: r for r in mk.market_trends(bars).collect()}
    assert rows[days[0]].daily_return is None and rows[days[0]].volatility is None
    assert math.isclose(rows[days[1]].daily_return, 0.1)
    assert rows[days[1]].volatility is None
    r = [0.1, 99.0 / 110.0 - 1]
    mean = sum(r) / 2
    sd = math.sqrt(sum((x - mean) ** 2 for x in r))
    assert rows[days[2]].volatility == round(sd, 6)
    assert rows[days[2]].trend.endswith(", high volatility")
    assert math.isclose(rows[days[2]].sma_short, sum(closes[:3]) / 3)


def test_dated_export_replaces_only_its_date(spark, summary_inputs):
    users, _ = summary_inputs
    root = f"{new_run_folder(spark, 'edge_export')}/events"
    files.export_dated_parquet(users, root, "2025-01-01")
    files.export_dated_parquet(users, root, "2025-01-02")
    files.export_dated_parquet(users.limit(0), root, "2025-01-01")
    assert files.read_dated_parquet(spark, root, "2025-01-01").count() == 0
    assert files.read_dated_parquet(spark, root, "2025-01-02").count() == users.count()
    assert files.read_dated_parquet(spark, root, "2025-01-09").count() == 0


def test_dated_read_prunes_other_dates(spark, summary_inputs):
    users, _ = summary_inputs
    root = f"{new_run_folder(spark, 'edge_prune')}/events"
    for d in ("2025-01-01", "2025-01-02"):
        files.export_dated_parquet(users, root, d)
    plan = files.read_dated_parquet(spark, root, "2025-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan and "2025-01-02" in plan


def test_group_medians_exact_with_ties_and_large_groups(spark):
    import random

    rnd = random.Random(3)
    rows = []
    groups = {
        "odd": [rnd.random() for _ in range(101)],
        "even": [rnd.random() for _ in range(100)],
        "ties": [1.0] * 5000 + [2.0] * 4999 + [0.5] * 3,
        "big": [rnd.gauss(0, 1) for _ in range(30001)],
        "one": [7.0],
        "two": [1.0, 4.0],
        "lo_ties": [1.0] * 5001 + [1.5] + [2.0] * 4998,
        "hi_ties": [1.0] * 4998 + [1.5] + [2.0] * 5001,
    }
    for g, values in groups.items():
        rows += [(g, v) for v in values]
    df = spark.createDataFrame(rows, "g STRING, price DOUBLE")
    got = {r.g: r.m for r in mk.group_medians(df, ["g"], accuracy=1000).collect()}

    def median(v):
        s = sorted(v)
        n = len(s)
        return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2

    assert got == {g: median(v) for g, v in groups.items()}


def test_late_ticks_do_not_depend_on_block_size(spark, tables_dir):
    from quarry.sources.tables import read_table

    prices = read_table(spark, tables_dir, "prices")
    one = sorted(map(tuple, mk.late_tick_arrivals(prices).collect()))
    many = sorted(map(tuple, mk.late_tick_arrivals(prices, rows_per_block=97).collect()))
    assert one == many and len(one) > 0


def test_outer_merge_equals_one_pass_summary(spark, tables_dir):
    from quarry.plans import users_payments as up

    totals = ops.joined_totals(up._users(spark, tables_dir), up._payments(spark, tables_dir))
    merged = ops.merge_city_with_country(ops.orders_per_city(totals), ops.avg_amount_per_country(totals))
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, ops.summarize(totals).collect()), key=repr)


def test_time_results_do_not_depend_on_session_zone(spark, tables_dir):
    from quarry.plans import market as mp
    from quarry.plans import payloads as pl

    jobs = [pl.stamp_iso_timestamp, pl.daily_payload_outcomes, pl.price_snapshot_daily_stats, mp.hourly_vwap, mp.aggregate_market_metrics]
    before = [sorted(map(tuple, j(spark, tables_dir).collect()), key=repr) for j in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = [sorted(map(tuple, j(spark, tables_dir).collect()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_backfill_overlapping_ranges_keep_one_copy_per_date(spark, summary_inputs):
    from quarry.plans import users_payments as up

    users, payments = summary_inputs
    root = f"{new_run_folder(spark, 'edge_backfill')}/analysis"
    up.backfill_summaries(users, payments, root, dt.date(2025, 1, 1), dt.date(2025, 1, 3))
    stored = up.backfill_summaries(users, payments, root, dt.date(2025, 1, 2), dt.date(2025, 1, 4))
    per_day = {r.ds: r["count"] for r in stored.groupBy("ds").count().collect()}
    assert per_day == {dt.date(2025, 1, d): len(EXPECTED_SUMMARY) for d in (1, 2, 3, 4)}


def test_bodies_must_be_strict_json(spark):
    rows = [
        # made up for the test: lenient-JSON bodies that strict parsers reject
        (1, MIDNIGHT, 200, '{"bitcoin":{"usd":NaN},"ethereum":{"usd":1}}', None),
        (2, MIDNIGHT, 200, "{'bitcoin':{'usd':1},'ethereum':{'usd':2}}", None),
        (3, MIDNIGHT, 200, "{'number':1,'people':[{'craft':'X','name':'A'}]}", None),
    ]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    assert {r.payload_id: r.reason for r in pp.extract_prices(payloads).collect()} == {1: "not_json", 2: "not_json", 3: "not_json"}
    assert not ro.parse_roster(payloads).where("payload_id = 3").first().parsed


def test_landed_json_lines_fail_on_invalid_records(spark):
    import os

    from quarry.plans import payloads as pl

    folder = new_run_folder(spark, "edge_landed")
    os.makedirs(f"{folder}/a/b")
    with open(f"{folder}/a/b/part.json", "w") as f:
        f.write('{"payload_id": 1, "fetched_at": "2025-01-01T00:00:00.000001Z", "status": 200, "body": "{\\"x\\":1}"}\n')
    got = pl.read_landed_payloads(spark, folder).first()
    assert (got.payload_id, got.body, got.error) == (1, '{"x":1}', None)
    with open(f"{folder}/a/bad.json", "w") as f:
        # made up for the test: a truncated record
        f.write('{"payload_id": 2, "fetched_at": \n')
    with pytest.raises(Exception):
        pl.read_landed_payloads(spark, folder).collect()
