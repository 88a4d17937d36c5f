"""Jobs over ``dated_payments``. The ``*_SQL`` constants state their results in plain SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import dated_payments as ops
from quarry.session import new_run_folder
from quarry.sources import files
from quarry.sources.tables import read_table

PAYER_DAILY_AMOUNTS_SQL = """
SELECT cpf, CAST(timezone('UTC', paid_at) AS DATE) AS day, count(*) AS payments, count(order_id) AS orders,
       count(amount) AS amounts, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT * FROM dated_payments) WHERE cpf IS NOT NULL AND paid_at IS NOT NULL GROUP BY ALL
"""

PAYER_RETENTION_COHORTS_SQL = """
WITH p AS (SELECT cpf, amount, CAST(date_trunc('month', timezone('UTC', paid_at)) AS DATE) AS month
           FROM (SELECT DISTINCT * FROM dated_payments) WHERE cpf IS NOT NULL AND paid_at IS NOT NULL),
f AS (SELECT cpf, min(month) AS cohort_month FROM p GROUP BY cpf),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT cpf) AS payers, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM p JOIN f USING (cpf) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

DATED_SUMMARY_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, cpf, order_id, amount, CAST(timezone('UTC', paid_at) AS DATE) AS day
           FROM dated_payments WHERE paid_at IS NOT NULL),
j AS (SELECT u.city, u.country, p.day, p.order_id, p.amount FROM users u JOIN p ON u.cpf = p.cpf),
d AS (SELECT CAST(range AS DATE) AS ds FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY)),
c AS (SELECT ds, city, count(order_id) AS total_orders FROM d JOIN j ON day <= ds WHERE city IS NOT NULL GROUP BY ds, city),
k AS (SELECT ds, country, CAST(CAST(sum(amount) AS VARCHAR) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_amount
      FROM d JOIN j ON day <= ds WHERE country IS NOT NULL GROUP BY ds, country)
SELECT coalesce(c.ds, k.ds) AS ds, city, total_orders, country, avg_order_amount
FROM c FULL JOIN k ON c.ds = k.ds AND c.city = k.country
"""

FIRST_DATE, LAST_DATE = dt.date(2025, 1, 1), dt.date(2025, 6, 30)


def payer_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and exact amount for each payer and day."""
    return ops.payer_daily_amounts(read_table(spark, tables_dir, "dated_payments"))


def payer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payers of each month's newcomers pay again, month by month."""
    return ops.payer_retention_cohorts(payer_daily_amounts(spark, tables_dir))


def update_summary_history(users: DataFrame, payments: DataFrame, root: str, first: dt.date, last: dt.date, late_days: int = 7) -> DataFrame:
    """Store the users-payments summary as it stood on each date from ``first`` to ``last``; return all dates.

    ``root`` holds the totals of each date beside its summary. A run starts from the latest totals stored
    for ``late_days`` or more before the day before ``first``, and reads only payments made since. So a new
    date costs the same however long the history, and payments that land up to ``late_days`` late still
    count. Each date replaces its own rows only, and running dates one by one or together gives the same.
    """
    spark, run = users.sparkSession, new_run_folder(users.sparkSession, "summary_history")
    stored = files.stored_dates(spark, f"{root}/totals")
    start = max((day for day in stored if day < first - dt.timedelta(late_days)), default=None)
    after = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(1))
    recent = payments.where(F.col("paid_at") < after(last))
    recent = recent.where(F.col("paid_at") >= after(start)) if start else recent
    ops.place_daily_totals(users, recent).write.parquet(f"{run}/added")
    added = spark.read.parquet(f"{run}/added")
    if start:
        before = files.read_dated_root(spark, f"{root}/totals").where(F.col("ds") == F.lit(start))
        added = added.unionByName(before.withColumnRenamed("ds", "day"))
    totals = ops.running_totals(added, first, last)
    files.export_dates(totals, f"{root}/totals", first, last)
    files.export_dates(ops.dated_summary(totals), f"{root}/summary", first, last)
    return files.read_dated_root(spark, f"{root}/summary").select("ds", "city", "total_orders", "country", "avg_order_amount")


def dated_summary_history(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_DATE, last: dt.date = LAST_DATE, root: str | None = None) -> DataFrame:
    """The daily users-payments summary as it stood on each date, kept below ``root`` or a new folder."""
    users, payments = (read_table(spark, tables_dir, name) for name in ("users", "dated_payments"))
    return update_summary_history(users, payments, root or new_run_folder(spark, "dated_summary_history"), first, last)


def city_order_forecast(spark: SparkSession, tables_dir: str, ds: dt.date = dt.date(2025, 6, 17), horizon: int = 14, forecast=ops.recent_mean) -> DataFrame:
    """The orders expected in each city for the days from ``ds`` on, by a replaceable forecasting function."""
    users, payments = (read_table(spark, tables_dir, name) for name in ("users", "dated_payments"))
    before = payments.where(F.col("paid_at") < F.lit(dt.datetime.combine(ds, dt.time(), dt.timezone.utc)))
    return ops.forecast_orders(ops.place_daily_totals(users, before), ds, horizon, forecast)
