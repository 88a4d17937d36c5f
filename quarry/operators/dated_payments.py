"""Payments with the time of payment: daily amounts for each payer, and how many payers come back."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.formatting import utc_day
from quarry.functions.money import mean_of

TOTAL_TYPE = "decimal(28,2)"


def payer_daily_amounts(payments: DataFrame) -> DataFrame:
    """``cpf``, ``day`` (UTC), ``payments``, ``orders``, ``amounts`` and ``total_amount``.

    A ``payment_id`` that landed twice counts once. Rows without a payer or a time are left out.
    Days are independent of each other, so new days can be added without the old ones.
    """
    known = payments.where("cpf IS NOT NULL AND paid_at IS NOT NULL").dropDuplicates(["payment_id"])
    return known.groupBy("cpf", utc_day(F.col("paid_at")).alias("day")).agg(
        F.count("*").alias("payments"),
        F.count("order_id").alias("orders"),
        F.count("amount").alias("amounts"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def payer_retention_cohorts(daily: DataFrame) -> DataFrame:
    """From :func:`payer_daily_amounts`, the payers of each month by the month of their first payment.

    A payer has one row for each month before cohorts are formed, so the payer with the most
    payments weighs no more than any other.
    """
    monthly = daily.groupBy("cpf", F.trunc("day", "month").alias("month")).agg(F.sum("total_amount").alias("total"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cpf")))
    counted = placed.groupBy("cohort_month", "month").agg(F.count("*").alias("payers"), F.sum("total").cast(TOTAL_TYPE).alias("total_amount"))
    own = F.when(F.col("month") == F.col("cohort_month"), F.col("payers"))
    return counted.select(
        "cohort_month",
        (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int").alias("months_since"),
        F.max(own).over(Window.partitionBy("cohort_month")).alias("cohort_size"),
        "payers",
        "total_amount",
    )


def place_daily_totals(users: DataFrame, payments: DataFrame) -> DataFrame:
    """``is_city``, ``place``, ``day``, ``orders``, ``amounts`` and ``total``: what the joined rows of users and
    payments add up to for each city and each country on each day of payment.

    Payments are reduced to one row for each payer and day before the join. Users rows that repeat multiply.
    """
    places = F.array(*[F.struct(F.lit(name == "city").alias("is_city"), F.col(name).alias("place")) for name in ("city", "country")])
    joined = users.select("cpf", F.inline(places)).where("place IS NOT NULL").join(payer_daily_amounts(payments), "cpf")
    return joined.groupBy("is_city", "place", "day").agg(
        F.sum("orders").alias("orders"), F.sum("amounts").alias("amounts"), F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("total")
    )


def running_totals(added: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """From totals by ``day``, those of all days up to each date ``ds`` from ``first`` to ``last``."""
    place = Window.partitionBy("is_city", "place").orderBy("ds")
    daily = added.withColumn("ds", F.greatest("day", F.lit(first))).groupBy("is_city", "place", "ds").agg(*[F.sum(c).alias(c) for c in ("orders", "amounts", "total")])
    until = F.coalesce(F.date_sub(F.lead("ds").over(place), 1), F.lit(last))
    running = daily.select("is_city", "place", *[F.sum(c).over(place).alias(c) for c in ("orders", "amounts", "total")], "ds", until.alias("until"))
    # A date without payments of a place repeats its totals of the date before.
    return running.withColumn("ds", F.explode(F.sequence("ds", "until"))).drop("until").withColumn("total", F.col("total").cast("decimal(38,2)"))


def dated_summary(totals: DataFrame) -> DataFrame:
    """``ds``, ``city``, ``total_orders``, ``country`` and ``avg_order_amount``: per date, the orders of each city
    beside the mean amount of the country of the same name; either stands alone without the other."""
    of = lambda is_city, value: F.max(F.when(F.col("is_city") == is_city, value))
    merged = totals.groupBy("ds", "place").agg(
        of(True, F.col("place")).alias("city"),
        of(True, F.col("orders")).alias("total_orders"),
        of(False, F.col("place")).alias("country"),
        of(False, mean_of(F.col("total"), F.col("amounts"))).alias("avg_order_amount"),
    )
    return merged.drop("place")


def by_group(df: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """Apply a user's function from pandas frame to pandas frame to each group of rows with equal ``keys``.

    A group is held whole by one task, so it must fit in a worker's memory: aggregate large groups
    first. No rows give no groups; null keys form a group like any other.
    """
    return df.groupBy(*keys).applyInPandas(function, schema)


def recent_mean(history: pd.Series, horizon: int) -> np.ndarray:
    """The same value for every day ahead: half the mean of the last week, half that of the last four."""
    return np.full(horizon, (history[-7:].mean() + history[-28:].mean()) / 2)


def forecast_orders(totals: DataFrame, run_date: dt.date, horizon: int = 14, forecast=recent_mean) -> DataFrame:
    """``city``, ``day`` and ``forecast``: the orders expected in each city from ``run_date`` on.

    ``totals`` comes from :func:`place_daily_totals`; days from ``run_date`` on are left out.
    ``forecast(history, horizon)`` is called once for each city that had orders, with its orders for every
    day since the first, zeros included. A task holds one number for each day of a city, never its payments.
    """

    def of_city(rows: pd.DataFrame) -> pd.DataFrame:
        ahead = pd.date_range(run_date, periods=horizon)
        orders = rows.set_index(pd.to_datetime(rows["day"]))["orders"]
        history = orders.reindex(pd.date_range(orders.index.min(), ahead[0], inclusive="left"), fill_value=0)
        expected = np.maximum(np.asarray(forecast(history, horizon), float), 0)
        return pd.DataFrame({"city": rows["place"].iloc[0], "day": ahead.date, "forecast": expected})

    past = totals.where(F.col("is_city") & (F.col("orders") > 0) & (F.col("day") < F.lit(run_date)))
    return by_group(past.select("place", "day", "orders"), ["place"], of_city, "city string, day date, forecast double")
