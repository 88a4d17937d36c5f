"""Landed price responses: validation, snapshots, quarantine and daily statistics.

A payload is usable when its body is a JSON object whose ``bitcoin`` and ``ethereum``
members are objects that each hold ``usd`` as a number or null. HTTP status plays no part:
error bodies sent with status 200 are caught by the shape check, and valid bodies are used
whatever the status says. Re-landed copies share a ``payload_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.formatting import iso_timestamp, prices_json, utc_day
from quarry.functions.money import exact_mean
from quarry.functions.payloads import STRICT_JSON, is_json_object, json_number

# Coin names in the response, the ticker symbols they publish under, and the currency read.
COIN_SYMBOLS = [("bitcoin", "BTC"), ("ethereum", "ETH")]
CURRENCY = "usd"


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``; re-landed copies are identical, so any one is kept."""
    return payloads.dropDuplicates(["payload_id"])


def extract_prices(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: ``valid``, ``btc_usd``, ``eth_usd`` and the invalid ``reason``.

    Also keeps ``fetched_at`` and ``status`` for the reports built on top. Bodies are parsed
    where they are read, so only the few columns of the result are shuffled to drop copies.
    """
    members = ", ".join(f"{coin} STRUCT<{CURRENCY}: VARIANT>" for coin, _ in COIN_SYMBOLS)
    rows = payloads.withColumns({"is_object": is_json_object(F.col("body")), "json": F.from_json("body", members, STRICT_JSON)})
    (btc_ok, btc), (eth_ok, eth) = (json_number(F.col("json")[coin][CURRENCY]) for coin, _ in COIN_SYMBOLS)
    valid = F.col("is_object") & btc_ok & eth_ok
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(~valid, F.lit("missing_key"))
    )
    extracted = rows.select(
        "payload_id",
        "fetched_at",
        "status",
        valid.alias("valid"),
        F.when(valid, btc).alias("btc_usd"),
        F.when(valid, eth).alias("eth_usd"),
        reason.alias("reason"),
    )
    return distinct_payloads(extracted)


def build_price_map(extracted: DataFrame) -> DataFrame:
    """Two rows per valid payload: ``(payload_id, symbol, price)`` for BTC and ETH."""
    pairs = F.array(
        F.struct(F.lit("BTC").alias("symbol"), F.col("btc_usd").alias("price")),
        F.struct(F.lit("ETH").alias("symbol"), F.col("eth_usd").alias("price")),
    )
    return extracted.where("valid").select("payload_id", "fetched_at", F.inline(pairs))


def stamp_iso_timestamp(payloads: DataFrame) -> DataFrame:
    """Every distinct payload with its fetch time as ISO-8601 UTC text."""
    return distinct_payloads(payloads).select(
        "payload_id", iso_timestamp(F.col("fetched_at")).alias("timestamp")
    )


def price_snapshots(extracted: DataFrame) -> DataFrame:
    """``(payload_id, timestamp, prices)`` for every valid payload; prices maps BTC and ETH."""
    return extracted.where("valid").select(
        "payload_id",
        iso_timestamp(F.col("fetched_at")).alias("timestamp"),
        F.create_map(F.lit("BTC"), F.col("btc_usd"), F.lit("ETH"), F.col("eth_usd")).alias("prices"),
    )


def price_payload_quarantine(extracted: DataFrame) -> DataFrame:
    """Invalid payloads with ``reason``: ``no_body``, ``not_json`` or ``missing_key``."""
    return extracted.where(~F.col("valid")).select("payload_id", "fetched_at", "status", "reason")


def price_report_lines(snapshots: DataFrame) -> DataFrame:
    """The two printed lines per snapshot: the timestamp and the prices as JSON."""
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("Timestamp: "), F.col("timestamp")).alias("line")),
        F.struct(
            F.lit(2).alias("line_no"),
            F.concat(F.lit("Crypto Prices: "), prices_json(F.col("prices"))).alias("line"),
        ),
    )
    return snapshots.select("payload_id", F.inline(lines))


def latest_price_per_coin(price_rows: DataFrame) -> DataFrame:
    """Per symbol, the non-NULL price with the latest ``fetched_at`` (ties: higher payload id).

    ``max`` over a struct is a partial aggregate, so each task sends one row per symbol.
    """
    best = (
        price_rows.where(F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(F.max(F.struct("fetched_at", "payload_id", "price")).alias("b"))
    )
    return best.select("symbol", "b.fetched_at", "b.price", "b.payload_id")


def daily_payload_outcomes(extracted: DataFrame) -> DataFrame:
    """Per UTC day of ``fetched_at``: payloads, valid ones, and invalid ones by reason."""
    def count_reason(r):
        return F.count(F.when(F.col("reason") == r, 1)).alias(r)

    return extracted.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        count_reason("no_body"),
        count_reason("not_json"),
        count_reason("missing_key"),
    )


def price_snapshot_daily_stats(price_rows: DataFrame) -> DataFrame:
    """Per UTC day and symbol: count, low, high, mean, first and last snapshot price."""
    order = F.struct("fetched_at", "payload_id")
    return (
        price_rows.where(F.col("price").isNotNull())
        .groupBy(utc_day(F.col("fetched_at")).alias("day"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            exact_mean(F.col("price")).alias("avg_price"),
            F.min_by("price", order).alias("first_price"),
            F.max_by("price", order).alias("last_price"),
        )
    )
