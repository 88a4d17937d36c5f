import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import dated_payments as ops
from quarry.operators import market as mk
from quarry.plans import dated_payments as dp
from tests.compare import assert_matches_sql

CASES = [(dp.payer_daily_amounts, dp.PAYER_DAILY_AMOUNTS_SQL), (dp.payer_retention_cohorts, dp.PAYER_RETENTION_COHORTS_SQL), (dp.dated_summary_history, dp.DATED_SUMMARY_HISTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)


def test_amounts_and_cohorts_by_hand(spark):
    at = lambda month, day, hour=12: dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", 10, Decimal("1.10"), "paid", at(1, 31, 23)),
        (1, "a", 10, Decimal("1.10"), "paid", at(1, 31, 23)),
        (2, "a", None, None, "failed", at(1, 31)),
        (3, "a", 11, Decimal("-2.00"), "paid", at(3, 1)),
        (4, "b", 12, None, "paid", at(1, 1)),
        (5, None, 13, Decimal("5.00"), "paid", at(1, 1)),
        (6, "b", 14, Decimal("5.00"), "paid", None),
    ]
    payments = spark.createDataFrame(rows, "payment_id long, cpf string, order_id long, amount decimal(18,2), status string, paid_at timestamp")
    daily = ops.payer_daily_amounts(payments)
    assert sorted(map(tuple, daily.collect())) == [
        ("a", dt.date(2025, 1, 31), 2, 1, 1, Decimal("1.10")),
        ("a", dt.date(2025, 3, 1), 1, 1, 1, Decimal("-2.00")),
        ("b", dt.date(2025, 1, 1), 1, 1, 0, None),
    ]
    january = dt.date(2025, 1, 1)
    assert sorted(map(tuple, ops.payer_retention_cohorts(daily).collect())) == [(january, 0, 2, 2, Decimal("1.10")), (january, 2, 2, 1, Decimal("-2.00"))]


def test_a_trend_decides_the_next_day_only(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 5, 6)]
    trends = spark.createDataFrame(list(zip(["BTC"] * 4, days, [10.0, 20.0, 10.0, 30.0], ["up", "up", "up, high volatility", "up"])), "symbol string, day date, close double, trend string")
    rows = mk.trend_backtest(trends).orderBy("day").collect()
    assert [tuple(r)[2:] for r in rows] == [(False, 1.0, 1.0, 1.0), (True, 2.0, 2.0, 2.0), (True, 1.0, 1.0, 2.0), (False, 1.0, 3.0, 2.0)]


def test_summary_history_by_hand_and_date_by_date(spark, tmp_path):
    day = lambda d: dt.date(2025, 1, d)
    at = lambda d, hour=23: dt.datetime(2025, 1, d, hour, 59, tzinfo=dt.timezone.utc)
    users = spark.createDataFrame([("a", "Rome", "Italy"), ("a", "Rome", None), ("b", "Singapore", "Singapore"), ("c", None, "Italy")], "cpf string, city string, country string")
    rows = [
        (1, "a", 10, Decimal("2.00"), at(2)),
        (1, "a", 10, Decimal("2.00"), at(2)),
        (2, "b", None, None, at(3, 0)),
        (3, "c", 12, Decimal("5.00"), at(14)),
        (4, "b", 13, Decimal("1.50"), at(15)),
        (5, "b", 14, Decimal("9.00"), None),
        (6, None, 15, Decimal("9.00"), at(2)),
    ]
    payments = spark.createDataFrame(rows, "payment_id long, cpf string, order_id long, amount decimal(18,2), paid_at timestamp")
    run = lambda root, first, last, paid=payments: {tuple(r) for r in dp.update_summary_history(users, paid, str(tmp_path / root), day(first), day(last), late_days=3).collect()}
    whole = run("whole", 1, 16)
    early = {("Rome", 2, None, None), (None, None, "Italy", 2.0)}
    singapore = {("Singapore", 0, "Singapore", None)}
    later = {("Rome", 2, None, None), (None, None, "Italy", 3.5)}
    want = {2: early, **{d: early | singapore for d in range(3, 14)}, 14: later | singapore, **{d: later | {("Singapore", 1, "Singapore", 1.5)} for d in (15, 16)}}
    assert whole == {(day(d), *row) for d, rows in want.items() for row in rows}
    for first, last in ((1, 1), (2, 8), (9, 9), (10, 13), (14, 14), (15, 16)):
        stepwise = run("steps", first, last)
    assert stepwise == whole
    # Rerunning a date changes nothing; and old payments are not read again for a new date.
    assert run("steps", 9, 9) == whole
    assert run("steps", 16, 16, payments.where(F.col("paid_at") > F.lit(at(12)))) == whole


def test_forecasts_see_each_citys_past_only(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [(True, "Rome", day(1), 4), (True, "Rome", day(3), 2), (True, "Rome", day(5), 99), (True, "Oslo", day(4), 1), (True, "Bonn", day(2), 0), (True, "Kyiv", day(6), 5), (False, "Rome", day(1), 7)]
    totals = spark.createDataFrame(rows, "is_city boolean, place string, day date, orders long")
    # Made up for the test: the whole history as one number, then a value below zero.
    digits = lambda history, horizon: [int("".join(str(int(n)) for n in history)), -1.0][:horizon]
    got = {tuple(r) for r in ops.forecast_orders(totals, day(5), 2, digits).collect()}
    assert got == {("Rome", day(5), 4020.0), ("Rome", day(6), 0.0), ("Oslo", day(5), 1.0), ("Oslo", day(6), 0.0)}
    assert {r.forecast for r in ops.forecast_orders(totals, day(5), 2).where("city = 'Rome'").collect()} == {1.5}


def test_forecasts_beat_last_weeks_mean(spark, tables_dir, duck):
    run = dt.date(2025, 6, 17)
    actual = """SELECT u.city, CAST(timezone('UTC', paid_at) AS DATE) AS day, count(*) AS n FROM users u
                JOIN (SELECT DISTINCT * FROM dated_payments) p ON u.cpf = p.cpf WHERE city IS NOT NULL AND order_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY ALL"""
    orders = {(city, day): n for city, day, n in duck.execute(actual).fetchall()}
    rows = dp.city_order_forecast(spark, tables_dir).collect()
    cities = {city for city, day in orders if day < run}
    assert {(r.city, r.day) for r in rows} == {(c, run + dt.timedelta(n)) for c in cities for n in range(14)} and len(rows) == 14 * len(cities)
    week = {c: sum(orders.get((c, run - dt.timedelta(n)), 0) for n in range(1, 8)) / 7 for c in cities}
    error = lambda guess: sum((guess(r) - orders.get((r.city, r.day), 0)) ** 2 for r in rows)
    assert error(lambda r: r.forecast) <= error(lambda r: week[r.city])
