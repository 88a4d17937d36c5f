"""Users and payments: the join, its summaries and its audits.

Most summaries here are sums over the users x payments join. Instead of materialising the
join, which multiplies rows and sends every row of a hot payer to one task, the payments are
first reduced to one row per payer (or per payer and status) with a map-side partial
aggregate, and only those totals are joined to the users. Because sums distribute over the
join (a users row joined to k payments contributes the sum of those k), the results equal the
row-level definitions exactly; money is summed as DECIMAL so the grouping order cannot change
the last digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.money import EXACT_TYPE, amount_or_null, exact_sum, is_present, mean_of, present_count, rest_or_null, total_amount, total_of

USER_COLUMNS = ["cpf", "city", "country", "first_name", "last_name", "date_birth"]
PAYMENT_COLUMNS = ["cpf", "order_id", "amount", "status"]
JOINED_COLUMNS = USER_COLUMNS + ["order_id", "amount", "status"]
SUMMARY_COLUMNS = ["city", "total_orders", "country", "avg_order_amount"]
SUMMARY_SCHEMA = "city string, total_orders long, country string, avg_order_amount double"
# Columns the summary needs in the joined export, matched case-sensitively.
REQUIRED_ANALYSIS_COLUMNS = ["city", "country", "amount", "order_id"]


def join_users_payments(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join on exact ``cpf`` text; NULL keys drop out and repeated rows multiply."""
    return (
        users.where(F.col("cpf").isNotNull())
        .join(payments.where(F.col("cpf").isNotNull()), "cpf", "inner")
        .select(*JOINED_COLUMNS)
    )


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_ANALYSIS_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged if it has every required column, else fail naming the missing.

    The check reads only the schema, so it fails before any Spark job runs.
    """
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def payer_totals(payments: DataFrame) -> DataFrame:
    """Per non-NULL payer: order rows, exact amount total and number of amounts.

    The partial aggregate collapses a hot payer to one row per input partition before the
    shuffle, so skew in ``cpf`` never reaches a single task.
    """
    return (
        payments.where(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(
            F.count("order_id").alias("order_rows"),
            exact_sum(F.col("amount")).alias("amount_total"),
            F.sum(rest_or_null(F.col("amount"))).alias("amount_rest"),
            present_count(F.col("amount")).alias("amount_rows"),
        )
    )


def joined_totals(users: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per users row that has payments, carrying its payer's totals.

    Summing these columns over any grouping of users equals summing over the joined rows.
    """
    return (
        users.where(F.col("cpf").isNotNull())
        .select("cpf", "city", "country")
        .join(payer_totals(payments), "cpf", "inner")
    )


def totals_of_joined_rows(joined: DataFrame) -> DataFrame:
    """The same measure columns as :func:`joined_totals`, computed from joined rows."""
    return joined.select(
        "cpf",
        "city",
        "country",
        F.col("order_id").isNotNull().cast("long").alias("order_rows"),
        amount_or_null(F.col("amount")).alias("amount_total"),
        rest_or_null(F.col("amount")).alias("amount_rest"),
        is_present(F.col("amount")).cast("long").alias("amount_rows"),
    )


def orders_per_city(totals: DataFrame) -> DataFrame:
    """``(city, total_orders)``: joined rows with a non-NULL order id, per non-NULL city."""
    return (
        totals.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.sum("order_rows").cast("long").alias("total_orders"))
    )


def avg_amount_per_country(totals: DataFrame) -> DataFrame:
    """``(country, avg_order_amount)``: mean amount per non-NULL country, NaN and NULL skipped."""
    return (
        totals.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(mean_of(total_of(F.sum("amount_total"), F.sum("amount_rest")), F.sum("amount_rows")).alias("avg_order_amount"))
    )


def merge_city_with_country(per_city: DataFrame, per_country: DataFrame) -> DataFrame:
    """Full outer merge of the city and country summaries on ``city = country``.

    Matching texts share a row; every other city or country keeps NULLs on the other side.
    Both inputs hold one row per key, so the merge cannot multiply rows.
    """
    c, k = per_city.alias("c"), per_country.alias("k")
    return c.join(k, F.col("c.city") == F.col("k.country"), "full").select(
        F.col("c.city").alias("city"),
        F.col("c.total_orders").alias("total_orders"),
        F.col("k.country").alias("country"),
        F.col("k.avg_order_amount").alias("avg_order_amount"),
    )


def summarize(totals: DataFrame) -> DataFrame:
    """The published summary: orders per city merged with mean amount per country.

    One pass computes both: a grouping-sets aggregate over ``(city)`` and ``(country)``
    reads the input once and shuffles only partial sums. Its city rows and country rows are
    then keyed by their text and folded by a second (small) aggregate, which is the full
    outer merge on ``city = country`` without a self-join: a key with both a city and a
    country row yields one row, any other key keeps NULLs on the missing side. The result
    equals :func:`merge_city_with_country` of the two separate summaries.
    """
    gid = F.col("gid")
    both = totals.groupingSets([["city"], ["country"]], "city", "country").agg(
        F.grouping_id().alias("gid"),
        F.sum("order_rows").cast("long").alias("total_orders"),
        mean_of(total_of(F.sum("amount_total"), F.sum("amount_rest")), F.sum("amount_rows")).alias("avg_order_amount"),
    )
    city_row = (gid == 1) & F.col("city").isNotNull()
    country_row = (gid == 2) & F.col("country").isNotNull()
    keyed = both.where(city_row | country_row).select(
        F.when(city_row, F.col("city")).otherwise(F.col("country")).alias("key"),
        city_row.alias("is_city"),
        country_row.alias("is_country"),
        F.when(city_row, F.col("total_orders")).alias("total_orders"),
        F.when(country_row, F.col("avg_order_amount")).alias("avg_order_amount"),
    )
    merged = keyed.groupBy("key").agg(
        F.max("is_city").alias("has_city"),
        F.max("is_country").alias("has_country"),
        F.max("total_orders").alias("total_orders"),
        F.max("avg_order_amount").alias("avg_order_amount"),
    )
    return merged.select(
        F.when(F.col("has_city"), F.col("key")).alias("city"),
        "total_orders",
        F.when(F.col("has_country"), F.col("key")).alias("country"),
        "avg_order_amount",
    )


def place_totals(totals: DataFrame) -> DataFrame:
    """:func:`joined_totals` per city and per country: one row for each ``place``, with ``is_city``."""
    places = F.array(*[F.struct(F.lit(name == "city").alias("is_city"), F.col(name).alias("place")) for name in ("city", "country")])
    return add_place_totals(totals.select("*", F.inline(places)).where("place IS NOT NULL"))


def add_place_totals(places: DataFrame) -> DataFrame:
    """The sums of the totals of each place, which can be added up again."""
    sums = {"order_rows": "long", "amount_total": EXACT_TYPE, "amount_rest": "double", "amount_rows": "long"}
    return places.groupBy("is_city", "place").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])


def summarize_places(places: DataFrame) -> DataFrame:
    """The published summary, as :func:`summarize` gives it, from :func:`place_totals`."""
    mean = mean_of(total_of(F.col("amount_total"), F.col("amount_rest")), F.col("amount_rows"))
    of = lambda is_city, value: F.max(F.when(F.col("is_city") == is_city, value))
    columns = zip(SUMMARY_COLUMNS, (of(True, F.col("place")), of(True, F.col("order_rows")), of(False, F.col("place")), of(False, mean)))
    return places.groupBy("place").agg(*[value.alias(name) for name, value in columns]).select(*SUMMARY_COLUMNS)


def city_measures(totals: DataFrame) -> DataFrame:
    """Order count and mean amount per city, keyed by the shared ``city`` column.

    Merging a per-city count with a per-city mean by full outer match on ``city`` yields one
    row per city holding both measures; since both come from the same rows, a single
    aggregate computes that merge in one shuffle instead of three.
    """
    return (
        totals.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.sum("order_rows").cast("long").alias("total_orders"),
            mean_of(total_of(F.sum("amount_total"), F.sum("amount_rest")), F.sum("amount_rows")).alias("avg_order_amount"),
        )
    )


def payments_without_user(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments rows whose ``cpf`` is NULL or matches no users row; repeats stay."""
    known = users.where(F.col("cpf").isNotNull()).select("cpf")
    return payments.join(known, "cpf", "left_anti").select(*PAYMENT_COLUMNS)


def users_without_payments(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct users rows with a non-NULL ``cpf`` that no payment refers to.

    Payer keys are made distinct first, which collapses a hot payer map-side.
    """
    payers = payments.where(F.col("cpf").isNotNull()).select("cpf").distinct()
    return (
        users.where(F.col("cpf").isNotNull())
        .select(*USER_COLUMNS)
        .distinct()
        .join(payers, "cpf", "left_anti")
        .select(*USER_COLUMNS)
    )


def payment_status_by_country(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Joined row count and exact amount total per non-NULL country and status."""
    per_payer_status = (
        payments.where(F.col("cpf").isNotNull())
        .groupBy("cpf", "status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            exact_sum(F.col("amount")).alias("total"),
            F.sum(rest_or_null(F.col("amount"))).alias("rest"),
        )
    )
    return (
        users.where(F.col("cpf").isNotNull() & F.col("country").isNotNull())
        .select("cpf", "country")
        .join(per_payer_status, "cpf", "inner")
        .groupBy("country", "status")
        .agg(
            F.sum("rows").cast("long").alias("payments"),
            total_of(F.sum("total"), F.sum("rest")).alias("total_amount"),
        )
    )


def distinct_orders_per_city(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids per non-NULL city among the joined rows (0 if none)."""
    payer_orders = payments.where(F.col("cpf").isNotNull()).select("cpf", "order_id").distinct()
    city_payers = (
        users.where(F.col("cpf").isNotNull() & F.col("city").isNotNull())
        .select("cpf", "city")
        .distinct()
    )
    return (
        city_payers.join(payer_orders, "cpf", "inner")
        .groupBy("city")
        .agg(F.countDistinct("order_id").alias("distinct_orders"))
    )


def rank_top(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of k rows per
    partition, so the full input is never sorted in one task; the rank window then runs over
    at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_cities_by_orders(per_city: DataFrame, k: int = 10) -> DataFrame:
    """Cities ranked by ``total_orders`` descending, ties by city text."""
    ranked = rank_top(per_city, k, [F.col("total_orders").desc(), F.col("city").asc()])
    return ranked.select("rank", "city", "total_orders")


def payer_amounts(payments: DataFrame) -> DataFrame:
    """Per non-NULL payer: exact total amount (NaN and NULL skipped) and row count."""
    return (
        payments.where(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(
            total_amount(F.col("amount")).alias("total_amount"),
            F.count(F.lit(1)).alias("payments"),
        )
    )


def top_payers_by_amount(payments: DataFrame, k: int = 10) -> DataFrame:
    """Payers ranked by total amount descending (NULL last), ties by ``cpf``."""
    order = [F.col("total_amount").desc_nulls_last(), F.col("cpf").asc()]
    return rank_top(payer_amounts(payments), k, order).select(
        "rank", "cpf", "total_amount", "payments"
    )


def duplicate_user_records(users: DataFrame) -> DataFrame:
    """Non-NULL ``cpf`` values on two or more users rows, with how many rows differ.

    Grouping by all six columns first treats two NULLs as equal and keeps the second
    aggregate's input to distinct rows.
    """
    distinct_rows = (
        users.where(F.col("cpf").isNotNull())
        .groupBy(*USER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        distinct_rows.groupBy("cpf")
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def distinct_payers_per_city(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Number of distinct ``cpf`` per non-NULL city among the joined rows.

    The payers of a city are its users rows whose ``cpf`` occurs in payments, so the count
    needs only a semi-join of users against distinct payer keys: its size is bounded by the
    users table however many payments there are, which makes the exact count as cheap as a
    sketch here and exact also for small cities.
    """
    payers = payments.where(F.col("cpf").isNotNull()).select("cpf").distinct()
    return (
        users.where(F.col("cpf").isNotNull() & F.col("city").isNotNull())
        .select("city", "cpf")
        .join(payers, "cpf", "left_semi")
        .groupBy("city")
        .agg(F.countDistinct("cpf").alias("payers"))
    )


def amount_quantiles_per_country(
    joined: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate amount percentiles per non-NULL country, with the exact amount count.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per group, so memory per
    group is bounded by ``accuracy`` and partial summaries combine across executors. The rank
    error is at most ``n / accuracy``.
    """
    rows = joined.where(
        F.col("country").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount")
    )
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    agg = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return agg.select(
        "country", "n_amounts", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitter_payers(payments: DataFrame, share: float = 0.01, candidate_share: float = 0.005) -> DataFrame:
    """Payers holding at least ``share`` of all payment rows with a non-NULL ``cpf``.

    Bounded memory in two passes. ``freqItems`` (the frequent-items algorithm of Karp,
    Schenker and Papadimitriou, run on the JVM) keeps at most ``1 / candidate_share``
    counters per task and returns every key above ``candidate_share`` of the rows, possibly
    with a few false candidates. The candidates, at most ``1 / candidate_share`` keys, are
    broadcast and their rows counted exactly; keys below ``share`` are then dropped.
    ``est_payments`` is the exact row count of the payer.
    """
    spark = payments.sparkSession
    keyed = payments.where(F.col("cpf").isNotNull()).select("cpf")
    found = keyed.stat.freqItems(["cpf"], support=candidate_share).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    if not candidates:
        return spark.createDataFrame([], "cpf STRING, est_payments BIGINT")
    wanted = spark.createDataFrame([(c,) for c in candidates], "cpf STRING")
    counted = (
        keyed.join(F.broadcast(wanted), "cpf", "left_semi")
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("est_payments"))
    )
    total = keyed.count()
    return counted.where(F.col("est_payments") >= F.lit(share * total))


def split_order_payments(payments: DataFrame) -> DataFrame:
    """Order ids on two or more payment rows, with distinct rows, payers and amount total."""
    distinct_rows = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy(*PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        distinct_rows.groupBy("order_id")
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("cpf").alias("payers"),
            total_amount(F.col("amount")).alias("total_amount"),
        )
        .where(F.col("rows") >= 2)
    )


def status_variant_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per raw status text, with its trimmed lower-case form.

    Shows how many rows the exact-text summaries keep apart as variants ('PAID', 'Paid ').
    NULL status is its own row.
    """
    return payments.groupBy("status").agg(F.count(F.lit(1)).alias("payments")).select(
        "status", F.lower(F.trim("status")).alias("normalized_status"), "payments"
    )


def digits_only(text: Column) -> Column:
    """The digits of a taxpayer number written with or without dots and dash."""
    return F.regexp_replace(text, "[^0-9]", "")


def formatted_cpf_payments(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments the exact join drops that would match a user once both cpf are reduced to digits.

    Both sides are semi/anti-joined on distinct keys, so repeated users never multiply rows
    and a hot payer is deduplicated map-side before the shuffle.
    """
    exact = users.where(F.col("cpf").isNotNull()).select("cpf").distinct()
    user_digits = users.where(F.col("cpf").isNotNull()).select(digits_only(F.col("cpf")).alias("digits")).distinct()
    unmatched = payments.where(F.col("cpf").isNotNull()).join(exact, "cpf", "left_anti")
    return (
        unmatched.withColumn("digits", digits_only(F.col("cpf")))
        .join(user_digits, "digits", "left_semi")
        .select(*PAYMENT_COLUMNS, F.col("digits").alias("digits_cpf"))
    )


# Accented Latin letters and the plain letters they fold to when comparing city names.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñý"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucny"


def city_key(city: Column) -> Column:
    """A comparison key for city text: trimmed, lower-cased, common Latin accents removed."""
    return F.translate(F.lower(F.trim(city)), ACCENTED, UNACCENTED)


def city_name_variants(users: DataFrame) -> DataFrame:
    """City texts that differ only by case, surrounding spaces or accents.

    One row per raw city text whose key (:func:`city_key`) is shared with another text:
    ``city_key``, ``city``, ``users`` (rows with that exact text) and ``spellings`` (distinct
    texts with that key). Users are first reduced to distinct city texts, so the per-key
    count and the join run over that small table.
    """
    per_text = users.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("users"))
    keyed = per_text.withColumn("city_key", city_key(F.col("city")))
    spellings = keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        keyed.join(spellings.where(F.col("spellings") > 1), "city_key")
        .select("city_key", "city", "users", "spellings")
    )


def normalised_city_summary(totals: DataFrame) -> DataFrame:
    """The published summary with city and country compared by :func:`city_key`.

    Spellings that differ only by case, surrounding spaces or common accents fall into one
    row; the rest of the definition (counts, exact means, merge of equal city and country
    keys) is that of :func:`summarize`.
    """
    keyed = totals.withColumn("city", city_key(F.col("city"))).withColumn("country", city_key(F.col("country")))
    return summarize(keyed)
