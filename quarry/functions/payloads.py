"""Column expressions that read JSON response bodies.

Spark's JSON parsers stop at the end of the first value and ignore what follows it. So a body is
parsed inside an array whose next element is the body's own hash: that element only reads back
if the body is one complete JSON value. Where an object repeats a member, the last one
counts that is an object, array or number where the reader needs one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse strict JSON only: no single-quoted strings and no NaN or Infinity number tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ROSTER_SCHEMA = "number INT, people ARRAY<STRUCT<craft: STRING, name: STRING>>"
PERSON_TYPE = "ARRAY<STRUCT<craft: STRING, name: STRING>>"


def is_json(text: Column) -> Column:
    """Whether ``text`` is one complete JSON value and nothing else; false for NULL."""
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "ARRAY<STRING>", STRICT_JSON)
    return F.coalesce(F.get(pair, F.lit(1)) == mark, F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one complete JSON object and nothing else; false for NULL."""
    return is_json(text) & text.rlike(r"^\s*\{")


def json_number(value: Column) -> tuple[Column, Column]:
    """``(ok, number)`` for a VARIANT: ``ok`` if it is there and is a number or JSON null, ``number``
    as DOUBLE (NULL for JSON null)."""
    ok = F.coalesce(F.schema_of_variant(value).rlike("^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit(False))
    return ok, F.when(ok, F.try_variant_get(value, "$", "double"))


def parse_roster_body(body: Column) -> tuple[Column, Column, Column]:
    """``(parsed, number, people)`` of a roster response body.

    ``parsed`` needs a JSON object whose ``number`` is a non-null integer and whose
    ``people`` is a non-null array of objects (elements that are not objects make the
    array NULL, and a JSON null element fails the check). Absent ``craft`` or ``name``
    members read as NULL.
    """
    fields = F.from_json(body, ROSTER_SCHEMA, STRICT_JSON)
    parsed = F.coalesce(
        is_json_object(body)
        & fields["number"].isNotNull()
        & fields["people"].isNotNull()
        & F.forall(fields["people"], lambda p: p.isNotNull()),
        F.lit(False),
    )
    return (
        parsed,
        F.when(parsed, fields["number"]),
        F.when(parsed, fields["people"]),
    )
