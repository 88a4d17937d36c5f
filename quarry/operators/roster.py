"""Landed crew roster responses: parsing, fallback, fan-out and greeting lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.formatting import greeting_message
from quarry.functions.payloads import PERSON_TYPE, parse_roster_body

DEFAULT_GREETING = "Hello! :)"
# Roster used when a response fails: the declared count and the (craft, name) list.
DEFAULT_FALLBACK_NUMBER = 12
DEFAULT_FALLBACK_PEOPLE = [
    ("ISS", "Oleg Kononenko"),
    ("ISS", "Nikolai Chub"),
    ("ISS", "Tracy Caldwell Dyson"),
    ("ISS", "Matthew Dominick"),
    ("ISS", "Michael Barratt"),
    ("ISS", "Jeanette Epps"),
    ("ISS", "Alexander Grebenkin"),
    ("ISS", "Butch Wilmore"),
    ("ISS", "Sunita Williams"),
    ("Tiangong", "Li Guangsu"),
    ("Tiangong", "Li Cong"),
    ("Tiangong", "Ye Guangfu"),
]


def parse_roster(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: ``parsed``, declared ``number`` and ``people`` list.

    Keeps ``status`` and ``fetched_at`` for the steps that need them.
    """
    parsed, number, people = parse_roster_body(F.col("body"))
    rows = payloads.select(
        "payload_id",
        "fetched_at",
        "status",
        parsed.alias("parsed"),
        number.alias("number"),
        people.alias("people"),
    )
    return rows.dropDuplicates(["payload_id"])


def _succeeded() -> Column:
    return F.col("status").between(200, 299) & F.col("parsed")


def successful_rosters(parsed: DataFrame) -> DataFrame:
    """Payloads fetched with a 2xx status whose body parsed."""
    return parsed.where(_succeeded())


def _people_literal(people) -> Column:
    return F.array(
        *[F.struct(F.lit(c).cast("string").alias("craft"), F.lit(n).cast("string").alias("name")) for c, n in people]
    ).cast(PERSON_TYPE)


def payload_fallback(
    parsed: DataFrame,
    fallback_number: int = DEFAULT_FALLBACK_NUMBER,
    fallback_people=DEFAULT_FALLBACK_PEOPLE,
) -> DataFrame:
    """The roster in use per payload: its own when it succeeded, else the whole fallback.

    Count and list always come from the same source; ``used_fallback`` says which.
    """
    ok = F.coalesce(_succeeded(), F.lit(False))
    return parsed.select(
        "payload_id",
        F.when(ok, F.col("number")).otherwise(F.lit(fallback_number)).cast("int").alias("number"),
        F.when(ok, F.col("people")).otherwise(_people_literal(fallback_people)).alias("people"),
        (~ok).alias("used_fallback"),
    )


def explode_roster(rosters: DataFrame, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """One work item per list element with its 0-based ``position`` and the greeting."""
    return rosters.select(
        "payload_id",
        "used_fallback",
        F.posexplode("people").alias("position", "person"),
    ).select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        F.col("person.craft").alias("craft"),
        F.col("person.name").alias("name"),
        F.lit(greeting).alias("greeting"),
        "used_fallback",
    )


def format_messages(items: DataFrame) -> DataFrame:
    """Adds ``message``: the greeting sentence of each work item."""
    return items.withColumn(
        "message", greeting_message(F.col("name"), F.col("craft"), F.col("greeting"))
    )


def roster_count_mismatch(parsed: DataFrame) -> DataFrame:
    """Parsed payloads whose declared count differs from the length of their list."""
    return parsed.where("parsed").select(
        "payload_id", "number", F.size("people").cast("int").alias("people_count")
    ).where(F.col("number") != F.col("people_count"))


def _listed(parsed: DataFrame) -> DataFrame:
    return successful_rosters(parsed).select(
        "payload_id", "fetched_at", F.explode("people").alias("p")
    ).select("payload_id", "fetched_at", F.col("p.craft").alias("craft"), F.col("p.name").alias("name"))


def people_per_craft(parsed: DataFrame) -> DataFrame:
    """Per craft: payloads listing it at least once, and list elements naming it."""
    return (
        _listed(parsed)
        .where(F.col("craft").isNotNull())
        .groupBy("craft")
        .agg(
            F.countDistinct("payload_id").alias("payloads"),
            F.count(F.lit(1)).alias("mentions"),
        )
    )


def crew_roster_history(parsed: DataFrame) -> DataFrame:
    """Per (name, craft): first and last fetch time listing it, and how many payloads did."""
    return (
        _listed(parsed)
        .where(F.col("craft").isNotNull() & F.col("name").isNotNull())
        .groupBy("name", "craft")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.countDistinct("payload_id").alias("payloads"),
        )
    )
