import pytest

from quarry.plans import market as mp
from tests.compare import assert_matches_sql

CASES = [
    (mp.price_series_scan, mp.PRICE_SERIES_SCAN_SQL),
    (mp.volume_series_scan, mp.VOLUME_SERIES_SCAN_SQL),
    (mp.filter_symbols, mp.FILTER_SYMBOLS_SQL),
    (mp.clean_market_data, mp.CLEAN_MARKET_DATA_SQL),
    (mp.aggregate_market_metrics, mp.AGGREGATE_MARKET_METRICS_SQL),
    (mp.market_trends, mp.MARKET_TRENDS_SQL),
    (mp.market_alerts, mp.MARKET_ALERTS_SQL),
    (mp.tick_corrections, mp.TICK_CORRECTIONS_SQL),
    (mp.hourly_vwap, mp.HOURLY_VWAP_SQL),
    (mp.late_tick_arrivals, mp.LATE_TICK_ARRIVALS_SQL),
    (mp.daily_return_correlation, mp.DAILY_RETURN_CORRELATION_SQL),
    (mp.top_volatile_days, mp.TOP_VOLATILE_DAYS_SQL),
    (mp.missing_trading_days, mp.MISSING_TRADING_DAYS_SQL),
    (mp.tick_quality_report, mp.TICK_QUALITY_REPORT_SQL),
    (mp.price_source_divergence, mp.PRICE_SOURCE_DIVERGENCE_SQL),
    (mp.trend_backtest, mp.TREND_BACKTEST_SQL),
    (mp.iterative_spike_filter, mp.ITERATIVE_SPIKE_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)
