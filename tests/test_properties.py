"""Property checks on random small inputs against plain Python definitions."""

import math
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import payments as ops

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

cpfs = st.sampled_from(["1", "2", "3", "4", None])
places = st.sampled_from(["Lima", "Peru", "lima", "Oslo", None])
amounts = st.one_of(st.none(), st.just(float("nan")), st.integers(-500, 500).map(lambda c: c / 4))
users_rows = st.lists(st.tuples(cpfs, places, places), max_size=8)
payment_rows = st.lists(st.tuples(cpfs, st.one_of(st.none(), st.integers(1, 5)), amounts), max_size=12)


def expected_summary(users, payments):
    joined = [(u, p) for u in users for p in payments if u[0] is not None and u[0] == p[0]]
    cities, countries = {}, {}
    for (_, city, country), (_, order_id, amount) in joined:
        if city is not None:
            cities[city] = cities.get(city, 0) + (order_id is not None)
        if country is not None:
            vals = countries.setdefault(country, [])
            if amount is not None and not math.isnan(amount):
                vals.append(amount)
    mean = {k: (sum(v) / len(v) if v else None) for k, v in countries.items()}
    keys = set(cities) | set(mean)
    return {
        (k if k in cities else None, cities.get(k), k if k in mean else None, mean.get(k)) for k in keys
    }


@SETTINGS
@given(users_rows, payment_rows)
def test_summary_matches_definition(spark, users, payments):
    u = spark.createDataFrame(
        [(c, ci, co, None, None, None) for c, ci, co in users],
        "cpf STRING, city STRING, country STRING, first_name STRING, last_name STRING, date_birth DATE",
    )
    p = spark.createDataFrame([(c, o, a, "paid") for c, o, a in payments], "cpf STRING, order_id BIGINT, amount DOUBLE, status STRING")
    expected = expected_summary(users, payments)
    fast = {tuple(r) for r in ops.summarize(ops.joined_totals(u.repartition(3), p.repartition(4))).collect()}
    rows = {tuple(r) for r in ops.summarize(ops.totals_of_joined_rows(ops.join_users_payments(u, p))).collect()}

    def close(a, b):
        return {(x[0], x[1], x[2], None if x[3] is None else round(x[3], 9)) for x in a} == {
            (x[0], x[1], x[2], None if x[3] is None else round(x[3], 9)) for x in b
        }

    assert close(fast, expected) and close(rows, expected)


keys = st.sampled_from(["a", "b", "c", "d"])
names = st.sampled_from(["x", "y", "O'Neil", " z ", None])


def _first_per_key(rows, held):
    """Smallest name per new key, NULL first (the other columns are equal here)."""
    out = {}
    for k, n in rows:
        if k is None or k in held:
            continue
        if k not in out:
            out[k] = n
        elif out[k] is None:
            continue
        elif n is None or n < out[k]:
            out[k] = n
    return out
