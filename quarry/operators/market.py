"""Market ticks: cleaning, daily bars, trends, alerts and tick audits.

Price and volume ticks arrive out of order; a higher ``seq`` for the same ``(symbol, ts)``
corrects an earlier tick. Cleaning keeps the valid rows, then the highest ``seq`` per
``(symbol, ts)`` with a partially aggregated ``max_by`` (no sort), and aligns volumes to
prices with a join on the same keys, so both sides arrive hash-partitioned alike and the
join adds no shuffle. Daily bars are a second partial aggregate; the per-day series that
trends run over hold one row per symbol and day, small however many ticks there are.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Coins the market job tracks, matched as exact text.
TRACKED_SYMBOLS = ["BTC", "ETH", "ADA", "LUNA", "SOL"]
SHORT_WINDOW = 3
LONG_WINDOW = 7
VOLATILITY_THRESHOLD = 0.05
HIGH_VOLATILITY = "high volatility"
ALERT_TEXT = "Triggering volatility alert"
NO_ALERT_TEXT = "No alert"


def price_series_scan(prices: DataFrame, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """Price ticks of the listed symbols, unchanged; the filter is pushed into the scan."""
    return prices.where(F.col("symbol").isin(list(symbols)))


def volume_series_scan(volumes: DataFrame, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """Volume ticks of the listed symbols, unchanged."""
    return volumes.where(F.col("symbol").isin(list(symbols)))


def filter_symbols(prices: DataFrame, volumes: DataFrame, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """Rows per listed symbol in each tick table; symbols found in neither are left out."""
    p = price_series_scan(prices, symbols).groupBy("symbol").agg(F.count(F.lit(1)).alias("price_rows"))
    v = volume_series_scan(volumes, symbols).groupBy("symbol").agg(F.count(F.lit(1)).alias("volume_rows"))
    return p.join(v, "symbol", "full").select(
        "symbol",
        F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
        F.coalesce("volume_rows", F.lit(0)).alias("volume_rows"),
    )


def valid_price() -> Column:
    """A usable price: not NULL, not NaN and above zero (NaN compares above every number)."""
    p = F.col("price")
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def valid_volume() -> Column:
    """A usable volume: not NULL and not negative; zero stays."""
    return F.col("volume").isNotNull() & (F.col("volume") >= 0)


def _keyed() -> Column:
    return F.col("symbol").isNotNull() & F.col("ts").isNotNull()


def latest_valid(ticks: DataFrame, value: str, valid: Column) -> DataFrame:
    """Valid rows only, then the highest ``seq`` per ``(symbol, ts)``.

    Validity is judged first, so an invalid correction leaves the earlier valid row in force.
    """
    return (
        ticks.where(_keyed() & valid)
        .groupBy("symbol", "ts")
        .agg(F.max_by(value, "seq").alias(value))
    )


def clean_market_data(prices: DataFrame, volumes: DataFrame, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """``(symbol, ts, price, volume)`` per clean price tick; volume NULL when it has none."""
    p = latest_valid(price_series_scan(prices, symbols), "price", valid_price())
    v = latest_valid(volume_series_scan(volumes, symbols), "volume", valid_volume())
    return p.join(v, ["symbol", "ts"], "left").select("symbol", "ts", "price", "volume")


def aggregate_market_metrics(clean: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and tick count per symbol."""
    return clean.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.min_by("price", "ts").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def market_trends(
    bars: DataFrame,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    threshold: float = VOLATILITY_THRESHOLD,
) -> DataFrame:
    """Return, moving averages, rolling volatility and trend text per symbol and day.

    Frames count observed days (gaps are ignored) and may be partial at the start.
    """
    w = Window.partitionBy("symbol").orderBy("day")
    ret = F.col("close") / F.lag("close").over(w) - F.lit(1.0)
    with_ret = bars.select("symbol", "day", "close", ret.alias("daily_return"))
    measured = with_ret.select(
        "symbol",
        "day",
        "close",
        "daily_return",
        F.avg("close").over(w.rowsBetween(-(short - 1), 0)).alias("sma_short"),
        F.avg("close").over(w.rowsBetween(-(long - 1), 0)).alias("sma_long"),
        F.round(F.stddev_samp("daily_return").over(w.rowsBetween(-(long - 1), 0)), 6).alias("volatility"),
    )
    s, lg = F.round("sma_short", 6), F.round("sma_long", 6)
    direction = F.when(s > lg, F.lit("up")).when(s < lg, F.lit("down")).otherwise(F.lit("flat"))
    flag = F.when(F.col("volatility") > F.lit(threshold), F.lit(", " + HIGH_VOLATILITY)).otherwise(F.lit(""))
    return measured.withColumn("trend", F.concat(direction, flag))


def volatility_alert(text: Column) -> Column:
    """The alert for a trend text: case-sensitive match of 'high volatility'; NULL gives none."""
    return F.when(text.contains(HIGH_VOLATILITY), F.lit(ALERT_TEXT)).otherwise(F.lit(NO_ALERT_TEXT))


def market_alerts(trends: DataFrame) -> DataFrame:
    """``(symbol, day, trend, alert)`` per symbol and day."""
    return trends.select("symbol", "day", "trend", volatility_alert(F.col("trend")).alias("alert"))


def tick_corrections(prices: DataFrame) -> DataFrame:
    """Per ``(symbol, ts)`` with two or more distinct ``seq``: first and last version."""
    return (
        prices.where(F.col("symbol").isNotNull())
        .groupBy("symbol", "ts")
        .agg(
            F.countDistinct("seq").alias("versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("price", "seq").alias("first_price"),
            F.max_by("price", "seq").alias("last_price"),
        )
        .where(F.col("versions") >= 2)
    )


def hour_of(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour from its own fields (no session time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_vwap(clean: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and hour over ticks with volume above 0.

    The sums are doubles: they hold any price, and their last digits may differ with the order
    of the additions.
    """
    return (
        clean.where(F.col("volume") > 0)
        .groupBy("symbol", hour_of(F.col("ts")).alias("hour"))
        .agg(
            (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("vwap"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
    )


def late_tick_arrivals(
    prices: DataFrame,
    threshold_us: int = 3_600_000_000,
    rows_per_block: int = 1_000_000,
    max_blocks: int = 1 << 20,
) -> DataFrame:
    """Ticks stamped earlier than the latest tick of any smaller ``seq``, by more than a threshold.

    The running maximum over the whole feed in ``seq`` order is computed without a global
    sort in one task: ``seq`` is cut into value ranges (about ``rows_per_block`` rows each
    when ``seq`` is dense, never more than ``max_blocks`` ranges); within a range a window
    gives the running maximum of earlier rows, and a prefix maximum over the table of range
    maxima (at most ``max_blocks`` rows, so it is broadcast) supplies everything before it.
    """
    spark: SparkSession = prices.sparkSession
    ticks = prices.dropDuplicates(["seq"]).select("seq", "symbol", "ts")
    bounds = ticks.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ, lateness_us BIGINT")
    blocks = max(1, min(max_blocks, -(-int(bounds["n"]) // rows_per_block)))
    width = max(1, (int(bounds["hi"]) - int(bounds["lo"])) // blocks + 1)
    blocked = ticks.withColumn("block", F.floor((F.col("seq") - F.lit(bounds["lo"])) / F.lit(width)).cast("long"))
    inner = blocked.withColumn(
        "before_in_block",
        F.max("ts").over(Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)),
    )
    block_max = blocked.groupBy("block").agg(F.max("ts").alias("block_max"))
    before_block = block_max.select(
        "block",
        F.max("block_max")
        .over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_block"),
    )
    earlier = F.greatest("before_in_block", "before_block")
    lateness = F.timestamp_diff("MICROSECOND", F.col("ts"), earlier)
    return (
        inner.join(F.broadcast(before_block), "block")
        .select("seq", "symbol", "ts", lateness.alias("lateness_us"))
        .where(F.col("lateness_us") > F.lit(threshold_us))
    )


def daily_return_correlation(trends: DataFrame, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """Pearson correlation of daily returns for every pair of listed symbols.

    The returns hold one row per symbol and day, so the self-join on day is small. Pairs without common days still
    appear, with ``n_days`` 0 and a NULL correlation; zero variance on either side also
    gives NULL.
    """
    spark = trends.sparkSession
    ordered = sorted(symbols)
    pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:]], "symbol_a STRING, symbol_b STRING"
    )
    r = trends.where(F.col("daily_return").isNotNull()).select("symbol", "day", "daily_return")
    a, b = r.alias("a"), r.alias("b")
    both = a.join(b, (F.col("a.day") == F.col("b.day")) & (F.col("a.symbol") < F.col("b.symbol")))
    stats = both.groupBy(F.col("a.symbol").alias("symbol_a"), F.col("b.symbol").alias("symbol_b")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.corr("a.daily_return", "b.daily_return").alias("r"),
        (F.min("a.daily_return") < F.max("a.daily_return")).alias("va"),
        (F.min("b.daily_return") < F.max("b.daily_return")).alias("vb"),
    )
    return pairs.join(stats, ["symbol_a", "symbol_b"], "left").select(
        "symbol_a",
        "symbol_b",
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        F.when(F.col("va") & F.col("vb"), F.col("r")).alias("correlation"),
    )


def top_volatile_days(trends: DataFrame, k: int = 5) -> DataFrame:
    """Per symbol, the ``k`` days with the highest volatility, ties to the earlier day."""
    w = Window.partitionBy("symbol").orderBy(F.col("volatility").desc(), F.col("day").asc())
    return (
        trends.where(F.col("volatility").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("symbol", "rank", "day", "volatility")
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Calendar days strictly inside each symbol's observed range without a bar."""
    ranges = bars.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    inside = ranges.where(F.datediff("last", "first") >= 2).select(
        "symbol",
        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("day"),
    )
    return inside.join(bars.select("symbol", "day"), ["symbol", "day"], "left_anti")


def approx_daily_median_price(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per symbol and day with the exact tick count.

    ``percentile_approx`` keeps a bounded, mergeable summary per group (rank error at most
    ``n / accuracy``), so a busy day never has to be held or sorted in one place.
    """
    return clean.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def tick_quality_report(prices: DataFrame, volumes: DataFrame, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """Per tick table and tracked symbol: rows, NULL values, invalid values, superseded, kept.

    ``rows = null_value + invalid_value + superseded + kept``. Rows with a NULL ``ts`` cannot
    occur (the tables promise ``ts``); they would count as invalid.
    """
    def one(df: DataFrame, source: str, value: str, valid: Column) -> DataFrame:
        scoped = df.where(F.col("symbol").isin(list(symbols)))
        null_v = F.col(value).isNull()
        ok = F.col("ts").isNotNull() & valid
        per_key = scoped.groupBy("symbol", "ts").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(null_v, 1)).alias("null_value"),
            F.count(F.when(~null_v & ~ok, 1)).alias("invalid_value"),
            F.count(F.when(ok, 1)).alias("valid_rows"),
        )
        return per_key.groupBy("symbol").agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("null_value").cast("long").alias("null_value"),
            F.sum("invalid_value").cast("long").alias("invalid_value"),
            F.sum(F.greatest(F.col("valid_rows") - 1, F.lit(0))).cast("long").alias("superseded"),
            F.count(F.when(F.col("valid_rows") > 0, 1)).alias("kept"),
        ).select(F.lit(source).alias("source"), "*")

    return one(prices, "prices", "price", valid_price()).unionByName(
        one(volumes, "volumes", "volume", valid_volume())
    )


def _sorted_medians(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Exact medians by a full sort of each group (used only where the bracket below fails)."""
    sizes = ticks.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranked = ticks.withColumn("r", F.row_number().over(Window.partitionBy(*keys).orderBy("price")))
    lo, hi = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return (
        ranked.join(sizes, keys)
        .where((F.col("r") == lo) | (F.col("r") == hi))
        .groupBy(*keys)
        .agg(F.avg("price").alias("m"))
    )


def group_medians(ticks: DataFrame, keys: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact median price per group (mean of the two middle values for an even count).

    No group is sorted whole. ``percentile_approx`` (rank error at most ``n / accuracy``)
    brackets the middle ranks with two values ``lo <= hi``; a partial aggregate counts the
    rows below ``lo`` and the ties at ``lo`` and ``hi``, and only the rows strictly between
    them (about ``4n / accuracy`` per group) are sorted to read off the middle ranks. A
    group whose bracket misses the middle ranks, which the error bound rules out, falls back
    to a full sort.
    """
    margin = 2.0 / accuracy
    bracket = F.percentile_approx("price", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy)
    stats = ticks.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), bracket.alias("b")).select(
        *keys, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi")
    )
    p = F.col("price")
    tagged = ticks.join(stats, keys)
    counts = tagged.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.count(F.when(p < F.col("lo"), 1)).alias("below"),
        F.count(F.when(p == F.col("lo"), 1)).alias("at_lo"),
        F.count(F.when((p > F.col("lo")) & (p < F.col("hi")), 1)).alias("inside"),
        F.count(F.when((p == F.col("hi")) & (F.col("hi") > F.col("lo")), 1)).alias("at_hi"),
    )
    k1, k2 = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    covered = (F.col("below") < k1) & (F.col("below") + F.col("at_lo") + F.col("inside") + F.col("at_hi") >= k2)
    counts = counts.withColumn("covered", covered).withColumn("k1", k1).withColumn("k2", k2)
    inner = (
        tagged.where((p > F.col("lo")) & (p < F.col("hi")))
        .select(*keys, "price")
        .withColumn("r", F.row_number().over(Window.partitionBy(*keys).orderBy("price")))
    )

    def value_at(k: Column, inner_value: Column) -> Column:
        below, at_lo, inside = F.col("below"), F.col("at_lo"), F.col("inside")
        return (
            F.when(k <= below + at_lo, F.col("lo"))
            .when(k <= below + at_lo + inside, inner_value)
            .otherwise(F.col("hi"))
        )

    ok = counts.where("covered")
    r1 = F.col("k1") - F.col("below") - F.col("at_lo")
    r2 = F.col("k2") - F.col("below") - F.col("at_lo")
    picked = ok.join(inner, keys, "left").groupBy(*keys, "lo", "hi", "below", "at_lo", "inside", "k1", "k2").agg(
        F.max(F.when(F.col("r") == r1, F.col("price"))).alias("inner_1"),
        F.max(F.when(F.col("r") == r2, F.col("price"))).alias("inner_2"),
    )
    exact = picked.select(
        *keys,
        ((value_at(F.col("k1"), F.col("inner_1")) + value_at(F.col("k2"), F.col("inner_2"))) / 2).alias("m"),
    )
    missed = counts.where(~F.col("covered")).select(*keys)
    fallback = _sorted_medians(ticks.join(missed, keys, "left_semi"), keys)
    return exact.unionByName(fallback)


def iterative_spike_filter(clean: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Ticks removed by repeated median clipping per symbol and day, with the round.

    Each round computes the median ``m`` of the ticks a group still keeps and removes those
    with ``|price - m| > tolerance * m``. A group whose round removes nothing is finished, so
    later rounds only revisit groups that changed. The clean ticks are written once to the
    shared folder; a round's candidates are those ticks of the still-active groups minus the
    ticks removed so far (a small set), so no round rewrites the full tick history.
    """
    keys = ["symbol", "day"]
    base = clean.select("symbol", "ts", "price", F.to_date("ts").alias("day")).checkpoint()
    active = None
    removed_so_far = None
    removed_rounds = []
    # Every round but the last removes a tick, so the rounds end by themselves.
    for round_no in count(1):
        candidates = base if active is None else base.join(active, keys, "left_semi")
        if removed_so_far is not None:
            candidates = candidates.join(removed_so_far, ["symbol", "ts"], "left_anti")
        medians = group_medians(candidates, keys)
        removed = (
            candidates.join(medians, keys)
            .where(F.abs(F.col("price") - F.col("m")) > F.lit(tolerance) * F.col("m"))
            .select("symbol", "ts", "price", F.lit(round_no).alias("round"), "day")
            .checkpoint()
        )
        if removed.isEmpty():
            break
        removed_rounds.append(removed.drop("day"))
        gone = removed.select("symbol", "ts")
        removed_so_far = gone if removed_so_far is None else removed_so_far.unionByName(gone)
        active = removed.select(*keys).distinct()
    if not removed_rounds:
        return clean.sparkSession.createDataFrame([], "symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, round INT")
    result = removed_rounds[0]
    for more in removed_rounds[1:]:
        result = result.unionByName(more)
    return result.select("symbol", "ts", "price", F.col("round").cast("int"))


def direction_features(bars: DataFrame, trends: DataFrame) -> DataFrame:
    """Per symbol and day: model features and ``label`` (next observed close is higher)."""
    w = Window.partitionBy("symbol").orderBy("day")
    joined = bars.join(trends.drop("close"), ["symbol", "day"])
    return joined.select(
        "symbol",
        "day",
        F.coalesce("daily_return", F.lit(0.0)).alias("f_return"),
        (F.col("sma_short") / F.col("sma_long") - 1).alias("f_sma_gap"),
        F.coalesce("volatility", F.lit(0.0)).alias("f_volatility"),
        ((F.col("high") - F.col("low")) / F.col("close")).alias("f_range"),
        ((F.col("close") - F.col("open")) / F.col("open")).alias("f_body"),
        F.log1p(F.coalesce(F.col("volume"), F.lit(0)).cast("double")).alias("f_log_volume"),
        F.log1p(F.col("n_ticks").cast("double")).alias("f_log_ticks"),
        (F.lead("close").over(w) > F.col("close")).cast("double").alias("label"),
    )


FEATURE_COLUMNS = ["f_return", "f_sma_gap", "f_volatility", "f_range", "f_body", "f_log_volume", "f_log_ticks"]


def next_day_direction_model(bars: DataFrame, trends: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Train a logistic regression for "next close is higher" and score every symbol-day.

    Days are split in time: the earliest ``train_share`` of days train the model, later days
    are held out. Training runs in Spark ML (distributed gradient aggregation on the JVM).
    Output: ``symbol, day, label, probability_up, predicted_up, split`` where ``split`` is
    ``train``, ``test`` or ``score`` (no next close yet, so no label).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = direction_features(bars, trends)
    cutoff = feats.agg(F.percentile_approx(F.datediff("day", F.lit("1970-01-01")), train_share).alias("c")).first()["c"]
    day_no = F.datediff("day", F.lit("1970-01-01"))
    split = (
        F.when(F.col("label").isNull(), F.lit("score"))
        .when(day_no <= F.lit(cutoff), F.lit("train"))
        .otherwise(F.lit("test"))
    )
    assembled = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw", handleInvalid="keep").transform(
        feats.withColumn("split", split).na.fill(0.0, FEATURE_COLUMNS)
    )
    train = assembled.where(F.col("split") == "train")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50).fit(
        scaler.transform(train)
    )
    # A trained model keeps its training summary and with it the session, which can't always be sent to
    # tasks (not after a query with an Observation). So only its numbers go there.
    scored = scaler.transform(assembled).withColumn("x", vector_to_array("features"))
    margin = sum((F.col("x")[i] * float(c) for i, c in enumerate(model.coefficients)), F.lit(float(model.intercept)))
    scored = scored.withColumn("probability_up", 1 - 1 / (1 + F.exp(margin)))
    return scored.select(
        "symbol",
        "day",
        F.col("label").cast("boolean").alias("label"),
        "probability_up",
        (F.col("probability_up") > 0.5).alias("predicted_up"),
        "split",
    )


def trend_backtest(trends: DataFrame) -> DataFrame:
    """What one unit of money becomes if a coin is held only after rising, calm days.

    A day's position comes from the trend of the observed day before it, so no row depends on
    later days. ``strategy_value`` and ``hold_value`` start at 1; ``peak_value`` is the highest
    ``strategy_value`` so far. Runs over one row per symbol and day.
    """
    days = Window.partitionBy("symbol").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    held = F.coalesce(F.lag("trend").over(days) == "up", F.lit(False))
    moves = trends.select("symbol", "day", "close", held.alias("held"), F.lag("close").over(days).alias("before"))
    growth = F.when(F.col("held"), F.col("close") / F.col("before")).otherwise(1.0)
    valued = moves.select(
        "symbol",
        "day",
        "held",
        F.product(growth).over(so_far).alias("strategy_value"),
        (F.col("close") / F.first("close").over(so_far)).alias("hold_value"),
    )
    return valued.withColumn("peak_value", F.max("strategy_value").over(so_far))
