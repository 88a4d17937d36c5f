"""Price and roster payload jobs over the landed ``price_payloads`` and ``roster_payloads``.

The ``*_SQL`` constants state the results in plain SQL (DuckDB dialect, JSON functions)
over tables named ``price_payloads`` and ``roster_payloads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.payloads import STRICT_JSON, is_json, is_json_object
from quarry.operators import price_payloads as pp
from quarry.operators import roster as ro
from quarry.session import new_run_folder
from quarry.sources.files import write_text_lines
from quarry.sources.http import fetch_and_land
from quarry.sources.tables import read_table

# Declared schema of a landed payload record.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL')"
_IS_OBJECT = "coalesce(json_type(j) = 'OBJECT', false)"


def _coin_ok(coin: str) -> str:
    return (
        f"coalesce(json_type(j, '$.{coin}') = 'OBJECT'"
        f" AND json_type(j, '$.{coin}.usd') IN {_NUMBER_TYPES}, false)"
    )


EXTRACTED_PRICES_SQL = f"""
SELECT payload_id, fetched_at, status, j,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN NOT {_IS_OBJECT} THEN 'not_json'
            WHEN NOT ({_coin_ok('bitcoin')} AND {_coin_ok('ethereum')}) THEN 'missing_key'
       END AS reason
FROM (SELECT DISTINCT ON (payload_id) *, CASE WHEN json_valid(body) THEN body END AS j FROM price_payloads)
"""

EXTRACT_PRICES_SQL = f"""
SELECT payload_id, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.bitcoin.usd') AS DOUBLE) END AS btc_usd,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.ethereum.usd') AS DOUBLE) END AS eth_usd
FROM ({EXTRACTED_PRICES_SQL})
"""

BUILD_PRICE_MAP_SQL = f"""
SELECT payload_id, 'BTC' AS symbol, btc_usd AS price FROM ({EXTRACT_PRICES_SQL}) WHERE valid
UNION ALL
SELECT payload_id, 'ETH' AS symbol, eth_usd AS price FROM ({EXTRACT_PRICES_SQL}) WHERE valid
"""

_ISO = (
    "strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S') ||"
    " CASE WHEN epoch_us(fetched_at) % 1000000 <> 0"
    " THEN '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END"
)

STAMP_ISO_TIMESTAMP_SQL = f"""
SELECT payload_id, {_ISO} AS timestamp FROM (SELECT DISTINCT ON (payload_id) * FROM price_payloads)
"""

PRICE_SNAPSHOTS_SQL = f"""
SELECT e.payload_id, {_ISO} AS timestamp, MAP {{'BTC': e.btc_usd, 'ETH': e.eth_usd}} AS prices
FROM ({EXTRACT_PRICES_SQL}) e JOIN (SELECT DISTINCT ON (payload_id) payload_id, fetched_at FROM price_payloads) p
  USING (payload_id)
WHERE e.valid
"""

PRICE_PAYLOAD_QUARANTINE_SQL = f"""
SELECT payload_id, fetched_at, status, reason FROM ({EXTRACTED_PRICES_SQL}) WHERE reason IS NOT NULL
"""

_PRICE_ROWS_SQL = f"""
SELECT m.payload_id, m.symbol, m.price, p.fetched_at
FROM ({BUILD_PRICE_MAP_SQL}) m JOIN (SELECT DISTINCT ON (payload_id) payload_id, fetched_at FROM price_payloads) p
  USING (payload_id)
"""

LATEST_PRICE_PER_COIN_SQL = f"""
SELECT symbol, fetched_at, price, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM ({_PRICE_ROWS_SQL}) WHERE price IS NOT NULL) WHERE rn = 1
"""

DAILY_PAYLOAD_OUTCOMES_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS payloads,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE reason = 'no_body') AS BIGINT) AS no_body,
       CAST(count(*) FILTER (WHERE reason = 'not_json') AS BIGINT) AS not_json,
       CAST(count(*) FILTER (WHERE reason = 'missing_key') AS BIGINT) AS missing_key
FROM ({EXTRACTED_PRICES_SQL}) GROUP BY 1
"""

PRICE_SNAPSHOT_DAILY_STATS_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, symbol, CAST(count(*) AS BIGINT) AS n_snapshots,
       min(price) AS min_price, max(price) AS max_price,
       CAST(CAST(sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_price,
       arg_min(price, (fetched_at, payload_id)) AS first_price,
       arg_max(price, (fetched_at, payload_id)) AS last_price
FROM ({_PRICE_ROWS_SQL}) WHERE price IS NOT NULL GROUP BY 1, 2
"""

_JSON_PRICE = "coalesce(CAST({x} AS VARCHAR), 'null')"
PRICE_REPORT_LINES_SQL = f"""
SELECT payload_id, 1 AS line_no, 'Timestamp: ' || timestamp AS line FROM ({PRICE_SNAPSHOTS_SQL})
UNION ALL
SELECT payload_id, 2 AS line_no,
       'Crypto Prices: {{"BTC":' || {_JSON_PRICE.format(x="prices['BTC']")}
         || ',"ETH":' || {_JSON_PRICE.format(x="prices['ETH']")} || '}}' AS line
FROM ({PRICE_SNAPSHOTS_SQL})
"""

_ROSTER_OK = (
    "coalesce(json_type(j) = 'OBJECT'"
    " AND json_type(j, '$.number') IN ('UBIGINT', 'BIGINT')"
    " AND CAST(json_extract_string(j, '$.number') AS HUGEINT) BETWEEN -2147483648 AND 2147483647"
    " AND json_type(j, '$.people') = 'ARRAY'"
    " AND len(list_filter(json_extract(j, '$.people[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0,"
    " false)"
)
_ROSTER_PEOPLE = (
    "list_transform(json_extract(j, '$.people[*]'),"
    " lambda x: {'craft': json_extract_string(x, '$.craft'), 'name': json_extract_string(x, '$.name')})"
)

PARSE_ROSTER_SQL = f"""
SELECT payload_id, {_ROSTER_OK} AS parsed,
       CASE WHEN {_ROSTER_OK} THEN CAST(json_extract_string(j, '$.number') AS INTEGER) END AS number,
       CASE WHEN {_ROSTER_OK} THEN {_ROSTER_PEOPLE} END AS people
FROM (SELECT DISTINCT ON (payload_id) *, CASE WHEN json_valid(body) THEN body END AS j FROM roster_payloads)
"""

_FALLBACK_PEOPLE_SQL = "[" + ", ".join(
    "{'craft': '%s', 'name': '%s'}" % (c, n) for c, n in ro.DEFAULT_FALLBACK_PEOPLE
) + "]"

PAYLOAD_FALLBACK_SQL = f"""
SELECT r.payload_id,
       CASE WHEN ok THEN r.number ELSE {ro.DEFAULT_FALLBACK_NUMBER} END AS number,
       CASE WHEN ok THEN r.people ELSE {_FALLBACK_PEOPLE_SQL} END AS people,
       NOT ok AS used_fallback
FROM (SELECT p.*, coalesce(s.status BETWEEN 200 AND 299, false) AND p.parsed AS ok
      FROM ({PARSE_ROSTER_SQL}) p
      JOIN (SELECT DISTINCT ON (payload_id) payload_id, status FROM roster_payloads) s USING (payload_id)) r
"""

EXPLODE_ROSTER_SQL = f"""
SELECT payload_id, CAST(pos - 1 AS INTEGER) AS position, people[pos].craft AS craft,
       people[pos].name AS name, 'Hello! :)' AS greeting
FROM (SELECT *, unnest(range(1, len(people) + 1)) AS pos FROM ({PAYLOAD_FALLBACK_SQL}))
"""

_MESSAGE = "name || ' is currently in space flying on the ' || craft || '! ' || greeting"

FORMAT_MESSAGES_SQL = f"SELECT payload_id, position, {_MESSAGE} AS message FROM ({EXPLODE_ROSTER_SQL})"

ROSTER_MESSAGES_SQL = f"""
SELECT e.payload_id, e.position, e.craft, e.name, {_MESSAGE} AS message, f.used_fallback
FROM ({EXPLODE_ROSTER_SQL}) e JOIN ({PAYLOAD_FALLBACK_SQL}) f USING (payload_id)
"""

WRITE_REPORT_LINES_SQL = f"SELECT message AS value FROM ({ROSTER_MESSAGES_SQL}) WHERE message IS NOT NULL"

ROSTER_COUNT_MISMATCH_SQL = f"""
SELECT payload_id, number, CAST(len(people) AS INTEGER) AS people_count
FROM ({PARSE_ROSTER_SQL}) WHERE parsed AND number <> len(people)
"""

_LISTED_SQL = f"""
SELECT p.payload_id, s.fetched_at, unnest(p.people, recursive := true)
FROM ({PARSE_ROSTER_SQL}) p
JOIN (SELECT DISTINCT ON (payload_id) payload_id, status, fetched_at FROM roster_payloads) s USING (payload_id)
WHERE p.parsed AND s.status BETWEEN 200 AND 299
"""

PEOPLE_PER_CRAFT_SQL = f"""
SELECT craft, CAST(count(DISTINCT payload_id) AS BIGINT) AS payloads, CAST(count(*) AS BIGINT) AS mentions
FROM ({_LISTED_SQL}) WHERE craft IS NOT NULL GROUP BY craft
"""

CREW_ROSTER_HISTORY_SQL = f"""
SELECT name, craft, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       CAST(count(DISTINCT payload_id) AS BIGINT) AS payloads
FROM ({_LISTED_SQL}) WHERE craft IS NOT NULL AND name IS NOT NULL GROUP BY name, craft
"""


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_payloads")



def _rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_payloads")


def extract_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and the two US dollar prices of every distinct price payload."""
    return pp.extract_prices(_prices(spark, tables_dir)).select("payload_id", "valid", "btc_usd", "eth_usd")


def build_price_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(payload_id, symbol, price)`` rows of the valid payloads."""
    return pp.build_price_map(pp.extract_prices(_prices(spark, tables_dir))).select(
        "payload_id", "symbol", "price"
    )


def stamp_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 fetch time text of every distinct payload."""
    return pp.stamp_iso_timestamp(_prices(spark, tables_dir))


def price_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads without usable prices, with the reason."""
    return pp.price_payload_quarantine(pp.extract_prices(_prices(spark, tables_dir)))


def run_price_snapshots(payloads: DataFrame, out_root: str) -> DataFrame:
    """The daily price job: snapshots, their report lines and the quarantine, all stored.

    The parsed payloads are persisted once and reused by the three outputs: Parquet snapshots
    and quarantine, and a text dataset of report lines (a lost cached block is re-parsed
    from the landed rows). Returns the stored snapshots.
    """
    spark = payloads.sparkSession
    extracted = pp.extract_prices(payloads).persist()
    try:
        pp.price_snapshots(extracted).write.mode("overwrite").parquet(f"{out_root}/snapshots")
        pp.price_payload_quarantine(extracted).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    finally:
        extracted.unpersist()
    stored = spark.read.parquet(f"{out_root}/snapshots")
    write_text_lines(pp.price_report_lines(stored), f"{out_root}/report", "line")
    return stored


def price_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price snapshot job; return the stored snapshots."""
    return run_price_snapshots(_prices(spark, tables_dir), new_run_folder(spark, "price_snapshots"))


def price_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two report lines per snapshot, also written as a text dataset."""
    lines = pp.price_report_lines(pp.price_snapshots(pp.extract_prices(_prices(spark, tables_dir))))
    write_text_lines(lines, f"{new_run_folder(spark, 'price_report_lines')}/report", "line")
    return lines


def latest_price_per_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known BTC and ETH price."""
    return pp.latest_price_per_coin(pp.build_price_map(pp.extract_prices(_prices(spark, tables_dir))))


def daily_payload_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable and unusable price payloads per day, by reason."""
    return pp.daily_payload_outcomes(pp.extract_prices(_prices(spark, tables_dir)))


def price_snapshot_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily BTC and ETH snapshot price statistics."""
    return pp.price_snapshot_daily_stats(pp.build_price_map(pp.extract_prices(_prices(spark, tables_dir))))


def read_landed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed JSON-lines payload records below ``folder``, typed by the declared schema.

    The schema is declared, never inferred, so no pass over the data is needed to plan the
    scan and a changed record cannot change column types. A line that is not one complete JSON
    object fails the job instead of becoming a row of NULLs; blank lines are no records.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).where("trim(value) != ''")
    wrong = F.raise_error(F.concat(F.lit("not a JSON object: "), F.left("value", F.lit(200)))).cast("boolean")
    checked = lines.where(F.when(is_json_object(F.col("value")), F.lit(True)).otherwise(wrong))
    return checked.select(F.from_json("value", PAYLOAD_SCHEMA, {"mode": "FAILFAST", **STRICT_JSON}).alias("r")).select("r.*")


def parse_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and people list of every distinct roster payload."""
    return ro.parse_roster(_rosters(spark, tables_dir)).select("payload_id", "parsed", "number", "people")


def payload_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster in use per payload, its own or the fallback."""
    return ro.payload_fallback(ro.parse_roster(_rosters(spark, tables_dir)))


def explode_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One work item per person of the roster in use."""
    rosters = ro.payload_fallback(ro.parse_roster(_rosters(spark, tables_dir)))
    return ro.explode_roster(rosters).drop("used_fallback")


def format_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greeting sentence of every work item."""
    rosters = ro.payload_fallback(ro.parse_roster(_rosters(spark, tables_dir)))
    return ro.format_messages(ro.explode_roster(rosters)).select("payload_id", "position", "message")


def roster_message_rows(payloads: DataFrame, greeting: str = ro.DEFAULT_GREETING) -> DataFrame:
    """Greeting rows of the roster job: ``payload_id, position, craft, name, message, used_fallback``."""
    rosters = ro.payload_fallback(ro.parse_roster(payloads))
    return ro.format_messages(ro.explode_roster(rosters, greeting)).select(
        "payload_id", "position", "craft", "name", "message", "used_fallback"
    )


def run_roster_messages(payloads: DataFrame, out_root: str, greeting: str = ro.DEFAULT_GREETING) -> DataFrame:
    """The daily roster job: store the greeting rows and write the messages as text lines."""
    spark = payloads.sparkSession
    roster_message_rows(payloads, greeting).write.mode("overwrite").parquet(f"{out_root}/messages")
    stored = spark.read.parquet(f"{out_root}/messages")
    write_text_lines(stored.where(F.col("message").isNotNull()), f"{out_root}/lines", "message")
    return stored


def roster_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the roster job; return the stored greeting rows."""
    return run_roster_messages(_rosters(spark, tables_dir), new_run_folder(spark, "roster_messages"))


def write_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the greeting messages as a text dataset and read the lines back."""
    rows = roster_message_rows(_rosters(spark, tables_dir)).where(F.col("message").isNotNull())
    return write_text_lines(rows, f"{new_run_folder(spark, 'write_report_lines')}/lines", "message")


def fetch_services(price_requests: DataFrame, roster_requests: DataFrame, root: str, **fetching) -> DataFrame:
    """The daily fetch of both services: land every response below ``root``, then run the price snapshot
    and roster jobs on what has landed.

    A price request is tried up to two more times when no JSON arrives; a roster request has a fallback
    instead. Returns one row per landed response: ``service``, ``payload_id``, ``status``, ``body``, ``error``
    and ``results``, the number of snapshots or greeting lines that it led to.
    """
    prices = fetch_and_land(price_requests, f"{root}/landed/prices", is_json(F.col("body")), retries=2, **fetching)
    rosters = fetch_and_land(roster_requests, f"{root}/landed/roster", F.lit(True), **fetching)
    found = []
    for service, landed, results in (
        ("prices", prices, run_price_snapshots(prices, f"{root}/prices")),
        ("roster", rosters, run_roster_messages(rosters, f"{root}/roster")),
    ):
        counts = results.groupBy("payload_id").agg(F.count("*").alias("results"))
        columns = (F.lit(service).alias("service"), "payload_id", "status", "body", "error", F.coalesce("results", F.lit(0)).alias("results"))
        found.append(landed.join(counts, "payload_id", "left").select(*columns))
    return found[0].union(found[1])


def roster_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rosters whose declared count differs from their list length."""
    return ro.roster_count_mismatch(ro.parse_roster(_rosters(spark, tables_dir)))


def people_per_craft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads and mentions per craft over successful rosters."""
    return ro.people_per_craft(ro.parse_roster(_rosters(spark, tables_dir)))


def crew_roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of each person aboard each craft."""
    return ro.crew_roster_history(ro.parse_roster(_rosters(spark, tables_dir)))
