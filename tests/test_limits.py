"""Values at the edges of what the jobs accept: incomplete JSON, extreme prices and amounts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.formatting import plain_double_text
from quarry.operators import market as mk
from quarry.operators import payments as pay
from quarry.operators import price_payloads as pp
from quarry.operators import roster as ro
from quarry.plans.payloads import read_landed_payloads

AT = dt.datetime(2025, 1, 1)
GOOD = '{"bitcoin":{"usd":1.5},"ethereum":{"usd":null}}'


def payloads(spark, bodies):
    return spark.createDataFrame(
        [(i, AT, 200, b, None) for i, b in enumerate(bodies)], "payload_id long, fetched_at timestamp, status int, body string, error string"
    )


def test_only_complete_json_objects_hold_prices(spark):
    # Made-up bodies: one good, the others not one JSON object with two objects that hold prices.
    bodies = [GOOD, GOOD + " trailing", GOOD + GOOD, f"[{GOOD}]", '{"bitcoin":"{\\"usd\\":1}","ethereum":{"usd":2}}', '{"bitcoin":{"usd":"1"},"ethereum":{"usd":2}}', GOOD[:-1], GOOD + ",1] x", GOOD + "],[1", None]
    rows = {r.payload_id: r for r in pp.extract_prices(payloads(spark, bodies)).collect()}
    assert [i for i, r in rows.items() if r.valid] == [0]
    assert (rows[0].btc_usd, rows[0].eth_usd) == (1.5, None)
    assert [rows[i].reason for i in range(1, 10)] == ["not_json", "not_json", "not_json", "missing_key", "missing_key", "not_json", "not_json", "not_json", "no_body"]


def test_of_repeated_members_the_last_counts(spark):
    # Made-up bodies: a member that isn't read is repeated, within another one too; then a price is.
    extra = '{"note":1,"note":{"a":1,"a":2},' + GOOD[1:]
    bodies = [extra, '{"bitcoin":{"usd":1},"bitcoin":{"usd":7},"ethereum":{"usd":2}}', '{"bitcoin":{"usd":1},"bitcoin":5,"ethereum":{"usd":2}}', '{"bitcoin":{"usd":1,"usd":"x"},"ethereum":{"usd":2}}']
    rows = pp.extract_prices(payloads(spark, bodies)).orderBy("payload_id").collect()
    assert [(r.valid, r.btc_usd, r.eth_usd, r.reason) for r in rows] == [(True, 1.5, None, None), (True, 7.0, 2.0, None), (True, 1.0, 2.0, None), (False, None, None, "missing_key")]
    roster = '{"note":1,"note":2,"number":1,"people":[{"craft":"A","name":"B"}]}'  # made up
    assert ro.parse_roster(payloads(spark, [roster])).first().parsed


def test_only_complete_rosters_parse(spark):
    good = '{"number":1,"people":[{"craft":"A","name":"B"}]}'  # made up
    rows = {r.payload_id: r.parsed for r in ro.parse_roster(payloads(spark, [good, good + " x", good + good, f"[{good}]"])).collect()}
    assert rows == {0: True, 1: False, 2: False, 3: False}


def test_bodies_are_not_shuffled(spark):
    plan = pp.extract_prices(payloads(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "body" not in plan.split("Project")[0]


def test_landed_line_with_text_after_the_record_fails(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"payload_id":1,"status":200}\n\n')
    assert [r.payload_id for r in read_landed_payloads(spark, str(tmp_path)).collect()] == [1]
    (tmp_path / "bad.json").write_text('{"payload_id":2,"status":200} junk\n')
    with pytest.raises(Exception, match="not a JSON object"):
        read_landed_payloads(spark, str(tmp_path)).collect()


def test_price_text_keeps_all_digits(spark):
    values = [0.00012345678901234567, 1.5e-19, 1e25, 1.25e8, 123456789.125, -2e-7, 60000.5, 3.0, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_double_text(F.col("x")).alias("t")).collect()
    assert all(float(r.t) == r.x and "E" not in r.t and "." in r.t for r in rows)
    assert [r.t for r in rows][1:5] == ["0.00000000000000000015", "1" + "0" * 25 + ".0", "125000000.0", "123456789.125"]


def test_amounts_outside_the_exact_type_count(spark):
    users = spark.createDataFrame([("a", "X", "inf"), ("b", "X", "tiny"), ("c", "X", "huge"), ("d", "X", "plain")], "cpf string, city string, country string")
    rows = [("a", 1, math.inf), ("a", 2, 1.0), ("b", 3, 3e-11), ("c", 4, 1e29), ("d", 5, 0.1), ("d", 6, 0.2), ("d", 7, math.nan), ("d", 8, None)]
    payments = spark.createDataFrame([(*r, "paid") for r in rows], "cpf string, order_id long, amount double, status string")
    means = {r.country: r.avg_order_amount for r in pay.avg_amount_per_country(pay.joined_totals(users, payments)).collect()}
    assert means == {"inf": math.inf, "tiny": 3e-11, "huge": 1e29, "plain": 0.15}


def test_extreme_returns_correlate(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 5)]
    rows = [("BTC", d, x) for d, x in zip(days, (1e-13, 2e-13, 3e-13, 2e6))] + [("ETH", d, x) for d, x in zip(days, (1e-13, 2e-13, 3e-13, 2e6))]
    trends = spark.createDataFrame(rows, "symbol string, day date, daily_return double")
    got = {(r.symbol_a, r.symbol_b): r for r in mk.daily_return_correlation(trends).collect()}
    assert got["BTC", "ETH"].correlation == pytest.approx(1.0) and got["ADA", "BTC"].correlation is None


def test_vwap_of_extreme_prices(spark):
    at = dt.datetime(2025, 1, 1, 5)
    ticks = spark.createDataFrame([("ADA", at, 1.1234567891e-6, 3), ("BTC", at, 2e10, 1), ("BTC", at, 4e10, 1)], "symbol string, ts timestamp_ntz, price double, volume long")
    assert {r.symbol: r.vwap for r in mk.hourly_vwap(ticks).collect()} == {"ADA": pytest.approx(1.1234567891e-6, rel=1e-12), "BTC": 3e10}
