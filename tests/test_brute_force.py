"""Queries without an SQL statement, checked against straightforward Python versions."""

import math

from quarry.plans import market as mp
from quarry.plans import users_payments as up


def _median(values):
    s = sorted(values)
    n = len(s)
    return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


def test_iterative_spike_filter(spark, tables_dir):
    clean = mp.clean_market_data(spark, tables_dir).toPandas()
    clean["day"] = clean["ts"].dt.date
    expected = {}
    for (sym, day), g in clean.groupby(["symbol", "day"]):
        kept = dict(zip(g["ts"], g["price"]))
        rnd = 0
        while True:
            rnd += 1
            m = _median(list(kept.values()))
            gone = [t for t, p in kept.items() if abs(p - m) > 0.2 * m]
            if not gone:
                break
            for t in gone:
                expected[(sym, t)] = (kept.pop(t), rnd)
    got = {(r.symbol, r.ts): (r.price, r["round"]) for r in mp.iterative_spike_filter(spark, tables_dir).collect()}
    assert got == {(s, t.to_pydatetime()): v for (s, t), v in expected.items()}


def _rank_ok(values, q, got):
    s = sorted(values)
    n = len(s)
    tol = math.ceil(0.01 * n)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_daily_median_price(spark, tables_dir):
    clean = mp.clean_market_data(spark, tables_dir).toPandas()
    clean["day"] = clean["ts"].dt.date
    groups = {k: list(g["price"]) for k, g in clean.groupby(["symbol", "day"])}
    rows = mp.approx_daily_median_price(spark, tables_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.symbol, r.day)]
        assert r.n_ticks == len(values)
        assert _rank_ok(values, 0.5, r.median_price)


def test_approx_amount_quantiles_per_country(spark, tables_dir):
    joined = up.join_users_payments(spark, tables_dir).toPandas()
    joined = joined[joined["country"].notna() & joined["amount"].notna()]
    groups = {k: list(g["amount"]) for k, g in joined.groupby("country")}
    rows = up.approx_amount_quantiles_per_country(spark, tables_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[r.country]
        assert r.n_amounts == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got)


def test_next_day_direction_model_scores_every_day(spark, tables_dir):
    scored = mp.next_day_direction_model(spark, tables_dir).toPandas()
    bars = mp.aggregate_market_metrics(spark, tables_dir).count()
    assert len(scored) == bars
    assert scored["probability_up"].between(0, 1).all()
    assert set(scored["split"]) <= {"train", "test", "score"}
    test = scored[scored["split"] == "test"]
    assert len(test) > 0
    accuracy = (test["predicted_up"] == test["label"]).mean()
    assert 0.0 <= accuracy <= 1.0
    assert scored[scored["split"] == "score"]["label"].isna().all()


def test_direction_scores_can_be_read_after_an_observed_query(spark, small_dir):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 5}
    assert all(0 <= r.probability_up <= 1 for r in mp.next_day_direction_model(spark, small_dir).collect())


def test_heavy_hitters_bounds(spark, tables_dir):
    pay = up._payments(spark, tables_dir).toPandas()
    pay = pay[pay["cpf"].notna()]
    counts = pay.groupby("cpf").size()
    n = len(pay)
    got = {r.cpf: r.est_payments for r in up.heavy_hitter_payers(spark, tables_dir).collect()}
    for cpf, c in counts.items():
        if c >= 0.01 * n:
            assert cpf in got
        if c < 0.005 * n:
            assert cpf not in got
    for cpf, est in got.items():
        assert abs(est - counts[cpf]) <= 0.005 * n


def test_direction_model_learns_momentum_on_held_out_days(spark):
    """Made up for the test: prices that move in runs of five days, so today's move predicts tomorrow's."""
    import datetime as dt

    from quarry.operators import market as mk

    rows = []
    for s, sym in enumerate(["BTC", "ETH", "ADA", "LUNA", "SOL"]):
        close = 100.0 + s
        for d in range(300):
            step = 1.02 if ((d + s) // 5) % 2 == 0 else 0.98
            close *= step
            day = dt.date(2025, 1, 1) + dt.timedelta(days=d)
            rows.append((sym, day, close, close * 1.01, close * 0.99, close, 1000, 10))
    bars = spark.createDataFrame(
        rows, "symbol STRING, day DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, n_ticks BIGINT"
    )
    scored = mk.next_day_direction_model(bars, mk.market_trends(bars)).toPandas()
    test = scored[scored["split"] == "test"]
    assert len(test) > 100
    accuracy = (test["predicted_up"] == test["label"]).mean()
    assert accuracy > 0.7
