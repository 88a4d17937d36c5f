"""Market jobs over the ``prices`` and ``volumes`` tick tables.

The ``*_SQL`` constants state the results in plain SQL over tables named ``prices`` and
``volumes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import market as mk
from quarry.operators import price_payloads as pp
from quarry.plans.payloads import PRICE_SNAPSHOT_DAILY_STATS_SQL
from quarry.session import new_run_folder
from quarry.sources.tables import read_table

_SYMS = "(" + ", ".join(f"'{s}'" for s in mk.TRACKED_SYMBOLS) + ")"

PRICE_SERIES_SCAN_SQL = f"SELECT * FROM prices WHERE symbol IN {_SYMS}"
VOLUME_SERIES_SCAN_SQL = f"SELECT * FROM volumes WHERE symbol IN {_SYMS}"

FILTER_SYMBOLS_SQL = f"""
SELECT coalesce(p.symbol, v.symbol) AS symbol, CAST(coalesce(p.n, 0) AS BIGINT) AS price_rows,
       CAST(coalesce(v.n, 0) AS BIGINT) AS volume_rows
FROM (SELECT symbol, count(*) AS n FROM prices WHERE symbol IN {_SYMS} GROUP BY symbol) p
FULL OUTER JOIN (SELECT symbol, count(*) AS n FROM volumes WHERE symbol IN {_SYMS} GROUP BY symbol) v
  ON p.symbol = v.symbol
"""

CLEAN_MARKET_DATA_SQL = f"""
WITH p AS (SELECT symbol, ts, arg_max(price, seq) AS price FROM prices
           WHERE symbol IN {_SYMS} AND ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
           GROUP BY symbol, ts),
     v AS (SELECT symbol, ts, arg_max(volume, seq) AS volume FROM volumes
           WHERE symbol IN {_SYMS} AND ts IS NOT NULL AND volume IS NOT NULL AND volume >= 0
           GROUP BY symbol, ts)
SELECT p.symbol, p.ts, p.price, v.volume FROM p LEFT JOIN v ON p.symbol = v.symbol AND p.ts = v.ts
"""

AGGREGATE_MARKET_METRICS_SQL = f"""
SELECT symbol, CAST(ts AS DATE) AS day, arg_min(price, ts) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS n_ticks
FROM ({CLEAN_MARKET_DATA_SQL}) GROUP BY symbol, CAST(ts AS DATE)
"""

MARKET_TRENDS_SQL = f"""
WITH r AS (
  SELECT symbol, day, close,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS daily_return
  FROM ({AGGREGATE_MARKET_METRICS_SQL})),
m AS (
  SELECT symbol, day, close, daily_return,
         avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sma_short,
         avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_long,
         round(stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY day
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 6) AS volatility
  FROM r)
SELECT *, CASE WHEN round(sma_short, 6) > round(sma_long, 6) THEN 'up'
               WHEN round(sma_short, 6) < round(sma_long, 6) THEN 'down' ELSE 'flat' END
          || CASE WHEN volatility > 0.05 THEN ', high volatility' ELSE '' END AS trend
FROM m
"""

MARKET_ALERTS_SQL = f"""
SELECT symbol, day, trend,
       CASE WHEN coalesce(contains(trend, 'high volatility'), false) THEN 'Triggering volatility alert'
            ELSE 'No alert' END AS alert
FROM ({MARKET_TRENDS_SQL})
"""

TICK_CORRECTIONS_SQL = """
SELECT symbol, ts, CAST(count(DISTINCT seq) AS BIGINT) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(price, seq) AS first_price, arg_max_null(price, seq) AS last_price
FROM prices WHERE symbol IS NOT NULL GROUP BY symbol, ts HAVING count(DISTINCT seq) >= 2
"""

HOURLY_VWAP_SQL = f"""
SELECT symbol, date_trunc('hour', ts) AS hour,
       sum(price * volume) / sum(volume) AS vwap,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_ticks
FROM ({CLEAN_MARKET_DATA_SQL}) WHERE volume > 0 GROUP BY symbol, date_trunc('hour', ts)
"""

LATE_TICK_ARRIVALS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) seq, symbol, ts FROM prices),
l AS (SELECT seq, symbol, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM t)
SELECT seq, symbol, ts, CAST(date_diff('microsecond', ts, before) AS BIGINT) AS lateness_us
FROM l WHERE date_diff('microsecond', ts, before) > 3600000000
"""

DAILY_RETURN_CORRELATION_SQL = f"""
WITH r AS (SELECT symbol, day, daily_return FROM ({MARKET_TRENDS_SQL}) WHERE daily_return IS NOT NULL),
s AS (SELECT unnest({list(sorted(mk.TRACKED_SYMBOLS))}) AS symbol),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM s a JOIN s b ON a.symbol < b.symbol),
c AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
             CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
                  THEN corr(a.daily_return, b.daily_return) END AS correlation
      FROM r a JOIN r b ON a.day = b.day AND a.symbol < b.symbol GROUP BY 1, 2)
SELECT p.symbol_a, p.symbol_b, CAST(coalesce(c.n, 0) AS BIGINT) AS n_days, c.correlation
FROM pairs p LEFT JOIN c USING (symbol_a, symbol_b)
"""

TOP_VOLATILE_DAYS_SQL = f"""
SELECT symbol, rank, day, volatility FROM (
  SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY volatility DESC, day) AS INTEGER) AS rank,
         day, volatility
  FROM ({MARKET_TRENDS_SQL}) WHERE volatility IS NOT NULL) WHERE rank <= 5
"""

MISSING_TRADING_DAYS_SQL = f"""
WITH b AS ({AGGREGATE_MARKET_METRICS_SQL}),
g AS (SELECT symbol, min(day) AS first, max(day) AS last FROM b GROUP BY symbol),
d AS (SELECT symbol, CAST(unnest(generate_series(first + 1, last - 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM g WHERE last - first >= 2)
SELECT d.symbol, d.day FROM d WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = d.symbol AND b.day = d.day)
"""

TICK_QUALITY_REPORT_SQL = f"""
WITH pk AS (SELECT symbol, ts, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nv,
                   count(*) FILTER (WHERE price IS NOT NULL AND NOT (NOT isnan(price) AND price > 0)) AS iv,
                   count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0) AS ok
            FROM prices WHERE symbol IN {_SYMS} GROUP BY symbol, ts),
vk AS (SELECT symbol, ts, count(*) AS rows, count(*) FILTER (WHERE volume IS NULL) AS nv,
              count(*) FILTER (WHERE volume < 0) AS iv, count(*) FILTER (WHERE volume >= 0) AS ok
       FROM volumes WHERE symbol IN {_SYMS} GROUP BY symbol, ts),
u AS (SELECT 'prices' AS source, * FROM pk UNION ALL SELECT 'volumes' AS source, * FROM vk)
SELECT source, symbol, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(nv) AS BIGINT) AS null_value,
       CAST(sum(iv) AS BIGINT) AS invalid_value, CAST(sum(greatest(ok - 1, 0)) AS BIGINT) AS superseded,
       CAST(count(*) FILTER (WHERE ok > 0) AS BIGINT) AS kept
FROM u GROUP BY source, symbol
"""


PRICE_SOURCE_DIVERGENCE_SQL = f"""
SELECT b.symbol, b.day, s.last_price AS snapshot_last, b.close AS tick_close,
       s.last_price / b.close - 1 AS rel_diff
FROM ({PRICE_SNAPSHOT_DAILY_STATS_SQL}) s JOIN ({AGGREGATE_MARKET_METRICS_SQL}) b
  ON s.symbol = b.symbol AND s.day = b.day
"""


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prices")


def _volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "volumes")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.clean_market_data(_prices(spark, tables_dir), _volumes(spark, tables_dir))


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.aggregate_market_metrics(_clean(spark, tables_dir))


def _trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.market_trends(_bars(spark, tables_dir))


def price_series_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price ticks of the tracked coins."""
    return mk.price_series_scan(_prices(spark, tables_dir))


def volume_series_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume ticks of the tracked coins."""
    return mk.volume_series_scan(_volumes(spark, tables_dir))


def filter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows per tracked coin in each table."""
    return mk.filter_symbols(_prices(spark, tables_dir), _volumes(spark, tables_dir))


def clean_market_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, corrected price ticks with their volumes."""
    return _clean(spark, tables_dir)


def aggregate_market_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars per tracked coin."""
    return _bars(spark, tables_dir)


def market_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trend measures per tracked coin."""
    return _trends(spark, tables_dir)


def run_market_alerts(prices: DataFrame, volumes: DataFrame, out_path: str) -> DataFrame:
    """The daily market job: clean, bar, trend, alert, and store the alerts as Parquet."""
    alerts = mk.market_alerts(mk.market_trends(mk.aggregate_market_metrics(mk.clean_market_data(prices, volumes))))
    alerts.write.mode("overwrite").parquet(out_path)
    return prices.sparkSession.read.parquet(out_path)


def market_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the market job; return the stored alerts."""
    out = f"{new_run_folder(spark, 'market_alerts')}/alerts"
    return run_market_alerts(_prices(spark, tables_dir), _volumes(spark, tables_dir), out)


def tick_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected price ticks: first and last version."""
    return mk.tick_corrections(_prices(spark, tables_dir))


def hourly_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume-weighted average price per tracked coin."""
    return mk.hourly_vwap(_clean(spark, tables_dir))


def late_tick_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price ticks that arrived more than an hour behind the feed."""
    return mk.late_tick_arrivals(_prices(spark, tables_dir))


def daily_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily returns for each pair of tracked coins."""
    return mk.daily_return_correlation(_trends(spark, tables_dir))


def top_volatile_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most volatile days per coin."""
    return mk.top_volatile_days(_trends(spark, tables_dir))


def missing_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without clean ticks inside each coin's range."""
    return mk.missing_trading_days(_bars(spark, tables_dir))


def iterative_spike_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price spikes removed by repeated median clipping."""
    return mk.iterative_spike_filter(_clean(spark, tables_dir))


def approx_daily_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median price per coin."""
    return mk.approx_daily_median_price(_clean(spark, tables_dir))


def tick_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and dropped tick counts per table and coin, by reason."""
    return mk.tick_quality_report(_prices(spark, tables_dir), _volumes(spark, tables_dir))


def next_day_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day direction scores per coin and day from a model trained on earlier days."""
    bars = _bars(spark, tables_dir).checkpoint()
    return mk.next_day_direction_model(bars, mk.market_trends(bars))


def price_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily BTC and ETH prices from the snapshot feed next to the tick feed's close.

    Reconciles the two price pipelines: per day and symbol present in both, the last
    snapshot price of the day (landed price payloads), the close of the daily bar (cleaned
    ticks), and ``rel_diff = snapshot_last / tick_close - 1``. Both inputs hold one row per
    symbol and day, so the join is small.
    """
    payloads = read_table(spark, tables_dir, "price_payloads")
    snaps = pp.price_snapshot_daily_stats(pp.build_price_map(pp.extract_prices(payloads)))
    bars = _bars(spark, tables_dir)
    return snaps.join(bars, ["symbol", "day"]).select(
        "symbol",
        "day",
        F.col("last_price").alias("snapshot_last"),
        F.col("close").alias("tick_close"),
        (F.col("last_price") / F.col("close") - F.lit(1.0)).alias("rel_diff"),
    )


# Rounds of median clipping as a recursive query: each round recomputes the median of the
# ticks a group still keeps, marks those too far from it, and continues only for groups that
# lost a tick in that round.
ITERATIVE_SPIKE_FILTER_SQL = f"""
WITH RECURSIVE c AS ({CLEAN_MARKET_DATA_SQL}),
rec(symbol, day, ts, price, it, status) AS (
  SELECT symbol, CAST(ts AS DATE), ts, price, 0, 'kept' FROM c
  UNION ALL
  SELECT symbol, day, ts, price, it + 1, CASE WHEN removed THEN 'removed' ELSE 'kept' END
  FROM (SELECT *, sum(CASE WHEN removed THEN 1 ELSE 0 END) OVER (PARTITION BY symbol, day) AS n_removed
        FROM (SELECT *, abs(price - m) > 0.2 * m AS removed
              FROM (SELECT *, median(price) OVER (PARTITION BY symbol, day) AS m
                    FROM rec WHERE status = 'kept')))
  WHERE n_removed > 0
)
SELECT symbol, ts, price, CAST(it AS INTEGER) AS round FROM rec WHERE status = 'removed'
"""

TREND_BACKTEST_SQL = f"""
WITH t AS (SELECT symbol, day, close, lag(close) OVER w AS before, coalesce(lag(trend) OVER w = 'up', false) AS held
           FROM ({MARKET_TRENDS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY day)),
v AS (SELECT symbol, day, held, product(CASE WHEN held THEN close / before ELSE 1.0 END) OVER w AS strategy_value,
             close / first_value(close) OVER w AS hold_value
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT *, max(strategy_value) OVER (PARTITION BY symbol ORDER BY day) AS peak_value FROM v
"""


def trend_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value over time of holding each coin only after rising, calm days."""
    return mk.trend_backtest(_trends(spark, tables_dir))
