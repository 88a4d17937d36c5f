import pytest

from quarry.plans import users_payments as up
from tests.compare import assert_matches_sql

CASES = [
    (up.join_users_payments, up.JOIN_USERS_PAYMENTS_SQL),
    (up.orders_per_city, up.ORDERS_PER_CITY_SQL),
    (up.avg_amount_per_country, up.AVG_AMOUNT_PER_COUNTRY_SQL),
    (up.users_payments_summary_of_tables, up.USERS_PAYMENTS_SUMMARY_SQL),
    (up.outer_merge_shared_key, up.OUTER_MERGE_SHARED_KEY_SQL),
    (up.payments_without_user, up.PAYMENTS_WITHOUT_USER_SQL),
    (up.users_without_payments, up.USERS_WITHOUT_PAYMENTS_SQL),
    (up.payment_status_by_country, up.PAYMENT_STATUS_BY_COUNTRY_SQL),
    (up.distinct_orders_per_city, up.DISTINCT_ORDERS_PER_CITY_SQL),
    (up.top_cities_by_orders, up.TOP_CITIES_BY_ORDERS_SQL),
    (up.top_payers_by_amount, up.TOP_PAYERS_BY_AMOUNT_SQL),
    (up.duplicate_user_records, up.DUPLICATE_USER_RECORDS_SQL),
    (up.approx_distinct_payers_per_city, up.DISTINCT_PAYERS_PER_CITY_SQL),
    (up.heavy_hitter_payers, up.HEAVY_HITTER_PAYERS_SQL),
    (up.split_order_payments, up.SPLIT_ORDER_PAYMENTS_SQL),
    (up.status_variant_counts, up.STATUS_VARIANT_COUNTS_SQL),
    (up.formatted_cpf_payments, up.FORMATTED_CPF_PAYMENTS_SQL),
    (up.city_name_variants, up.CITY_NAME_VARIANTS_SQL),
    (up.normalised_city_summary, up.NORMALISED_CITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)


def test_flagship_publishes_summary(spark, tables_dir, duck):
    assert_matches_sql(up.users_payments_summary(spark, tables_dir), duck, up.USERS_PAYMENTS_SUMMARY_SQL)
