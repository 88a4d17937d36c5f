"""Users and payments jobs: the daily summary and the analyses around it.

Every job takes the folder holding the ``users`` and ``payments`` Parquet tables. Jobs that
store results write below a fresh folder under the session's shared folder
(``spark.checkpoint.dir``). The ``*_SQL`` constants state the same results in plain SQL over
tables named ``users`` and ``payments``; the test suite runs them on DuckDB as an
independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import payments as ops
from quarry.session import new_run_folder
from quarry.sources import catalog, files, jdbc
from quarry.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2025, 1, 1)
# Embedded in-memory database used when the session names none; it lives in the driver JVM,
# so a cluster sets spark.quarry.jdbc.url to a shared database instead.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:quarry;create=true"

# Mean of the amounts with NaN and NULL skipped, summed exactly as DECIMAL(38,10). Doubles go
# through text both ways, so the decimal digits are the shortest decimal form of each double,
# as in Spark's casts.
_MEAN = (
    "CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(p.amount) THEN p.amount END AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)"
    " / nullif(count(CASE WHEN NOT isnan(p.amount) THEN 1 END), 0)"
)

JOIN_USERS_PAYMENTS_SQL = """
SELECT u.cpf, u.city, u.country, u.first_name, u.last_name, u.date_birth,
       p.order_id, p.amount, p.status
FROM users u JOIN payments p ON u.cpf = p.cpf
"""

ORDERS_PER_CITY_SQL = """
SELECT u.city, CAST(count(p.order_id) AS BIGINT) AS total_orders
FROM users u JOIN payments p ON u.cpf = p.cpf
WHERE u.city IS NOT NULL
GROUP BY u.city
"""

AVG_AMOUNT_PER_COUNTRY_SQL = f"""
SELECT u.country, {_MEAN} AS avg_order_amount
FROM users u JOIN payments p ON u.cpf = p.cpf
WHERE u.country IS NOT NULL
GROUP BY u.country
"""

USERS_PAYMENTS_SUMMARY_SQL = f"""
WITH c AS ({ORDERS_PER_CITY_SQL}), k AS ({AVG_AMOUNT_PER_COUNTRY_SQL})
SELECT c.city, c.total_orders, k.country, k.avg_order_amount
FROM c FULL OUTER JOIN k ON c.city = k.country
"""

OUTER_MERGE_SHARED_KEY_SQL = f"""
WITH c AS ({ORDERS_PER_CITY_SQL}),
     m AS (SELECT u.city, {_MEAN} AS avg_order_amount
           FROM users u JOIN payments p ON u.cpf = p.cpf
           WHERE u.city IS NOT NULL GROUP BY u.city)
SELECT coalesce(c.city, m.city) AS city, c.total_orders, m.avg_order_amount
FROM c FULL OUTER JOIN m ON c.city = m.city
"""

PAYMENTS_WITHOUT_USER_SQL = """
SELECT p.cpf, p.order_id, p.amount, p.status FROM payments p
WHERE p.cpf IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.cpf = p.cpf)
"""

USERS_WITHOUT_PAYMENTS_SQL = """
SELECT DISTINCT cpf, city, country, first_name, last_name, date_birth FROM users u
WHERE u.cpf IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.cpf = u.cpf)
"""

PAYMENT_STATUS_BY_COUNTRY_SQL = """
SELECT u.country, p.status, CAST(count(*) AS BIGINT) AS payments,
       CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(p.amount) THEN p.amount END AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)
         AS total_amount
FROM users u JOIN payments p ON u.cpf = p.cpf
WHERE u.country IS NOT NULL
GROUP BY u.country, p.status
"""

DISTINCT_ORDERS_PER_CITY_SQL = """
SELECT u.city, CAST(count(DISTINCT p.order_id) AS BIGINT) AS distinct_orders
FROM users u JOIN payments p ON u.cpf = p.cpf
WHERE u.city IS NOT NULL
GROUP BY u.city
"""

TOP_CITIES_BY_ORDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, city) AS INTEGER) AS rank,
       city, total_orders
FROM ({ORDERS_PER_CITY_SQL})
ORDER BY rank LIMIT 10
"""

TOP_PAYERS_BY_AMOUNT_SQL = """
WITH t AS (
  SELECT cpf,
         CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(amount) THEN amount END AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)
           AS total_amount,
         CAST(count(*) AS BIGINT) AS payments
  FROM payments WHERE cpf IS NOT NULL GROUP BY cpf)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, cpf) AS INTEGER) AS rank,
       cpf, total_amount, payments
FROM t ORDER BY rank LIMIT 10
"""

DUPLICATE_USER_RECORDS_SQL = """
WITH d AS (SELECT cpf, city, country, first_name, last_name, date_birth, count(*) AS copies
           FROM users WHERE cpf IS NOT NULL
           GROUP BY cpf, city, country, first_name, last_name, date_birth)
SELECT cpf, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM d GROUP BY cpf HAVING sum(copies) >= 2
"""

DISTINCT_PAYERS_PER_CITY_SQL = """
SELECT u.city, CAST(count(DISTINCT u.cpf) AS BIGINT) AS payers
FROM users u JOIN payments p ON u.cpf = p.cpf
WHERE u.city IS NOT NULL
GROUP BY u.city
"""

HEAVY_HITTER_PAYERS_SQL = """
WITH c AS (SELECT cpf, count(*) AS n FROM payments WHERE cpf IS NOT NULL GROUP BY cpf)
SELECT cpf, CAST(n AS BIGINT) AS est_payments FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

SPLIT_ORDER_PAYMENTS_SQL = """
WITH d AS (SELECT cpf, order_id, amount, status, count(*) AS copies
           FROM payments WHERE order_id IS NOT NULL
           GROUP BY cpf, order_id, amount, status)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT cpf) AS BIGINT) AS payers,
       CAST(CAST(sum(CAST(CAST(CASE WHEN NOT isnan(amount) THEN amount END AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)
         AS total_amount
FROM d GROUP BY order_id HAVING sum(copies) >= 2
"""


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.joined_totals(_users(spark, tables_dir), _payments(spark, tables_dir))


def join_users_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users joined to their payments on exact ``cpf``, nine columns."""
    return ops.join_users_payments(_users(spark, tables_dir), _payments(spark, tables_dir))


def orders_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows with an order id per city."""
    return ops.orders_per_city(_totals(spark, tables_dir))


def avg_amount_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean payment amount per country over the joined rows."""
    return ops.avg_amount_per_country(_totals(spark, tables_dir))


def users_payments_summary_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary computed straight from the tables, without the publishing steps."""
    return ops.summarize(_totals(spark, tables_dir))


def outer_merge_shared_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and mean amount per city, merged on the shared ``city`` key."""
    return ops.city_measures(_totals(spark, tables_dir))


def payments_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments the join drops because no user has their ``cpf``."""
    return ops.payments_without_user(_users(spark, tables_dir), _payments(spark, tables_dir))


def users_without_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users no payment refers to."""
    return ops.users_without_payments(_users(spark, tables_dir), _payments(spark, tables_dir))


def payment_status_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined payment count and amount per country and status."""
    return ops.payment_status_by_country(_users(spark, tables_dir), _payments(spark, tables_dir))


def distinct_orders_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per city among the joined rows."""
    return ops.distinct_orders_per_city(_users(spark, tables_dir), _payments(spark, tables_dir))


def top_cities_by_orders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most order rows."""
    return ops.top_cities_by_orders(ops.orders_per_city(_totals(spark, tables_dir)), k)


def top_payers_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` payers with the largest paid total."""
    return ops.top_payers_by_amount(_payments(spark, tables_dir), k)


def duplicate_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer numbers on several users rows."""
    return ops.duplicate_user_records(_users(spark, tables_dir))


def approx_distinct_payers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payers per city (counted exactly; see the operator)."""
    return ops.distinct_payers_per_city(_users(spark, tables_dir), _payments(spark, tables_dir))


def approx_amount_quantiles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per country."""
    return ops.amount_quantiles_per_country(join_users_payments(spark, tables_dir))


def heavy_hitter_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers with at least 1% of all payment rows."""
    return ops.heavy_hitter_payers(_payments(spark, tables_dir))


def split_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid in several rows."""
    return ops.split_order_payments(_payments(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined export, read back, validated to hold the analysis columns."""
    run = new_run_folder(spark, "require_columns")
    files.export_dated_parquet(join_users_payments(spark, tables_dir), f"{run}/events", DEFAULT_RUN_DATE)
    back = files.read_dated_parquet(spark, f"{run}/events", DEFAULT_RUN_DATE)
    return ops.require_columns(back)


def export_dated_parquet(spark: SparkSession, tables_dir: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    """Export the joined rows for ``ds`` and return everything stored under the root."""
    root = f"{new_run_folder(spark, 'export_dated_parquet')}/events"
    files.export_dated_parquet(join_users_payments(spark, tables_dir), root, ds)
    return files.read_dated_root(spark, root)


def materialize_query(spark: SparkSession, tables_dir: str, schema: str = "analytics") -> DataFrame:
    """Store the join query's result as catalog table ``<schema>.user_payments``."""
    location = f"{new_run_folder(spark, 'materialize_query')}/{schema}.db"
    return catalog.materialize_query(
        join_users_payments(spark, tables_dir), f"{schema}.user_payments", location
    )


def load_table_replace(spark: SparkSession, tables_dir: str, schema: str = "analytics") -> DataFrame:
    """Load the landed payments files into catalog table ``<schema>.payments``."""
    location = f"{new_run_folder(spark, 'load_table_replace')}/{schema}.db"
    return catalog.load_table_replace(
        spark, f"{tables_dir.rstrip('/')}/payments.parquet", f"{schema}.payments", location
    )


def backfill_dated_summaries(
    spark: SparkSession, tables_dir: str, first=dt.date(2025, 1, 1), last=dt.date(2025, 1, 3)
) -> DataFrame:
    """Compute the summary for every run date from ``first`` to ``last`` into its own folder."""
    root = f"{new_run_folder(spark, 'backfill_dated_summaries')}/analysis"
    return backfill_summaries(_users(spark, tables_dir), _payments(spark, tables_dir), root, first, last)


def backfill_summaries(users: DataFrame, payments: DataFrame, root: str, first, last) -> DataFrame:
    """Write the summary once per date of ``[first, last]`` below ``root``; return all dates.

    The inputs carry no dates, so the summary is computed and cut from lineage once
    (a reliable checkpoint in the shared folder) and then written into each date's folder.
    Each date replaces only its own folder.
    """
    summary = ops.summarize(ops.joined_totals(users, payments)).checkpoint()
    day = first
    while day <= last:
        files.export_dated_parquet(summary, root, day)
        day += dt.timedelta(days=1)
    stored = files.read_dated_root(users.sparkSession, root)
    return stored.select("ds", *ops.SUMMARY_COLUMNS)


def publish_users_payments_summary(
    spark: SparkSession,
    users_prefix: str,
    payments_prefix: str,
    work_root: str,
    ds=DEFAULT_RUN_DATE,
    schema: str = "analytics",
    jdbc_url: str = EMBEDDED_JDBC_URL,
    jdbc_table: str = "analysis",
) -> DataFrame:
    """The daily users-payments job, end to end.

    1. Replace catalog tables ``users`` and ``payments`` with the landed files.
    2. Store their join as catalog table ``user_payments``.
    3. Export the joined rows for ``ds``, replacing only that date.
    4. Read that date back and check it has the columns the analysis needs.
    5. Summarise: orders per city and mean amount per country, merged where the texts match.
    6. Export the summary for ``ds``; only after that export, replace the database table.

    Returns the published summary as read back from its dated export.
    """
    location = f"{work_root}/{schema}.db"
    users = catalog.load_table_replace(spark, users_prefix, f"{schema}.users", location)
    payments = catalog.load_table_replace(spark, payments_prefix, f"{schema}.payments", location)
    joined = catalog.materialize_query(
        ops.join_users_payments(users, payments), f"{schema}.user_payments", location
    )
    files.export_dated_parquet(joined, f"{work_root}/events", ds)
    exported = ops.require_columns(files.read_dated_parquet(spark, f"{work_root}/events", ds))
    summary = ops.summarize(ops.totals_of_joined_rows(exported))
    files.export_dated_parquet(summary, f"{work_root}/analysis", ds)
    published = files.read_dated_parquet(spark, f"{work_root}/analysis", ds, ops.SUMMARY_COLUMNS)
    jdbc.jdbc_replace_table(published, jdbc_url, jdbc_table)
    return published


def _jdbc_url(spark: SparkSession) -> str:
    return spark.conf.get("spark.quarry.jdbc.url", None) or EMBEDDED_JDBC_URL


def _published_table(url: str) -> str:
    """``public.analysis``; the embedded database reserves the word, so it is quoted there."""
    return '"public".analysis' if url.startswith("jdbc:derby:") else "public.analysis"


def users_payments_summary(spark: SparkSession, tables_dir: str, ds=DEFAULT_RUN_DATE, root: str | None = None) -> DataFrame:
    """Run the daily summary job on the tables in ``tables_dir`` for run date ``ds``.

    Dated exports collect below ``root``; without one, the run has a new folder of its own.
    """
    return publish_users_payments_summary(
        spark,
        f"{tables_dir.rstrip('/')}/users.parquet",
        f"{tables_dir.rstrip('/')}/payments.parquet",
        root or new_run_folder(spark, "users_payments_summary"),
        ds,
        jdbc_url=_jdbc_url(spark),
    )


def jdbc_write_replace(spark: SparkSession, tables_dir: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the dated summary export to database table ``public.analysis``; read it back."""
    root = f"{new_run_folder(spark, 'jdbc_write_replace')}/analysis"
    summary = users_payments_summary_of_tables(spark, tables_dir)
    files.export_dated_parquet(summary, root, ds)
    exported = files.read_dated_parquet(spark, root, ds, ops.SUMMARY_COLUMNS)
    url = _jdbc_url(spark)
    table = _published_table(url)
    jdbc.jdbc_replace_table(exported, url, table)
    return jdbc.jdbc_table_scan(spark, url, table).select(
        F.col("city").cast("string"),
        F.col("total_orders").cast("long"),
        F.col("country").cast("string"),
        F.col("avg_order_amount").cast("double"),
    )



# The join query with placeholders bound to DataFrames by name, as users write it.
JOIN_TEMPLATE = """
SELECT u.cpf, u.city, u.country, u.first_name, u.last_name, u.date_birth,
       p.order_id, p.amount, p.status
FROM {users} u JOIN {payments} p ON u.cpf = p.cpf
"""


def sql_transform(spark: SparkSession, query: str, output_table: str | None = None, schema_location: str | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders are bound to the given DataFrames.

    Binding goes through ``spark.sql(query, **tables)``, so Spark plans the query with the
    DataFrames as subqueries: no text templating, and filters and pruning still reach the
    scans. With ``output_table`` the result is stored as that catalog table, replacing it.
    """
    result = spark.sql(query, **tables)
    if output_table:
        return catalog.replace_table(result, output_table, schema_location)
    return result


def sql_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the join query as user SQL with ``{users}`` and ``{payments}`` bound; store it."""
    location = f"{new_run_folder(spark, 'sql_transform')}/analytics.db"
    return sql_transform(
        spark,
        JOIN_TEMPLATE,
        "analytics.user_payments_sql",
        location,
        users=_users(spark, tables_dir),
        payments=_payments(spark, tables_dir),
    )


def dataframe_transform(df: DataFrame, fn, *args, **kwargs) -> DataFrame:
    """Apply a user's table-to-table function. Column names keep the case ``fn`` gives them."""
    return df.transform(fn, *args, **kwargs)


def _orders_and_mean_by_city(df: DataFrame) -> DataFrame:
    """An example user function with mixed-case output names."""
    totals = ops.totals_of_joined_rows(df)
    return ops.city_measures(totals).select(
        F.col("city").alias("City"),
        F.col("total_orders").alias("totalOrders"),
        F.col("avg_order_amount").alias("AVG_Amount"),
    )


def dataframe_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a user function with mixed-case column names to the joined rows."""
    return dataframe_transform(join_users_payments(spark, tables_dir), _orders_and_mean_by_city)


LOAD_TABLE_REPLACE_SQL = "SELECT cpf, order_id, amount, status FROM payments"
MATERIALIZE_QUERY_SQL = JOIN_USERS_PAYMENTS_SQL
REQUIRE_COLUMNS_SQL = JOIN_USERS_PAYMENTS_SQL
SQL_TRANSFORM_SQL = JOIN_USERS_PAYMENTS_SQL
EXPORT_DATED_PARQUET_SQL = f"SELECT *, DATE '2025-01-01' AS ds FROM ({JOIN_USERS_PAYMENTS_SQL})"
JDBC_WRITE_REPLACE_SQL = USERS_PAYMENTS_SUMMARY_SQL
BACKFILL_DATED_SUMMARIES_SQL = f"""
SELECT d.ds, s.city, s.total_orders, s.country, s.avg_order_amount
FROM (VALUES (DATE '2025-01-01'), (DATE '2025-01-02'), (DATE '2025-01-03')) d(ds),
     ({USERS_PAYMENTS_SUMMARY_SQL}) s
"""
DATAFRAME_TRANSFORM_SQL = f"""
WITH c AS ({OUTER_MERGE_SHARED_KEY_SQL})
SELECT city AS "City", total_orders AS "totalOrders", avg_order_amount AS "AVG_Amount" FROM c
"""


STATUS_VARIANT_COUNTS_SQL = """
SELECT status, lower(trim(status)) AS normalized_status, CAST(count(*) AS BIGINT) AS payments
FROM payments GROUP BY status
"""

FORMATTED_CPF_PAYMENTS_SQL = """
SELECT p.cpf, p.order_id, p.amount, p.status, regexp_replace(p.cpf, '[^0-9]', '', 'g') AS digits_cpf
FROM payments p
WHERE p.cpf IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.cpf = p.cpf)
  AND EXISTS (SELECT 1 FROM users u WHERE u.cpf IS NOT NULL
              AND regexp_replace(u.cpf, '[^0-9]', '', 'g') = regexp_replace(p.cpf, '[^0-9]', '', 'g'))
"""


def status_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows per raw status variant."""
    return ops.status_variant_counts(_payments(spark, tables_dir))


def formatted_cpf_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments dropped only because their cpf is formatted differently from the user's."""
    return ops.formatted_cpf_payments(_users(spark, tables_dir), _payments(spark, tables_dir))


CITY_NAME_VARIANTS_SQL = f"""
WITH t AS (SELECT city, count(*) AS users,
                  translate(lower(trim(city)), '{ops.ACCENTED}', '{ops.UNACCENTED}') AS city_key
           FROM users WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT city_key, count(*) AS spellings FROM t GROUP BY city_key HAVING count(*) > 1)
SELECT t.city_key, t.city, CAST(t.users AS BIGINT) AS users, CAST(k.spellings AS BIGINT) AS spellings
FROM t JOIN k USING (city_key)
"""


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings that collapse to the same key."""
    return ops.city_name_variants(_users(spark, tables_dir))


_KEY = "translate(lower(trim({x})), '" + ops.ACCENTED + "', '" + ops.UNACCENTED + "')"
_KEYED = f"""
(SELECT cpf, {_KEY.format(x="city")} AS city, {_KEY.format(x="country")} AS country FROM users)
"""
NORMALISED_CITY_SUMMARY_SQL = USERS_PAYMENTS_SUMMARY_SQL.replace("FROM users u JOIN", f"FROM {_KEYED} u JOIN")


def normalised_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users-payments summary keyed by normalised city and country texts."""
    return ops.normalised_city_summary(_totals(spark, tables_dir))
