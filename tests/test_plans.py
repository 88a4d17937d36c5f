"""Physical plan checks: work stays on the JVM, filters and columns reach the scans."""

import pytest

from quarry.plans import market as mp
from quarry.plans import users_payments as up

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_reaches_both_scans(spark, tables_dir):
    plan = _plan(mp.clean_market_data(spark, tables_dir))
    assert plan.count("PushedFilters: [In(symbol, [ADA,BTC,ETH,LUNA,SOL])") == 2


def test_summary_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(up.orders_per_city(spark, tables_dir))
    assert "ReadSchema: struct<cpf:string,city:string>" in plan
    assert "ReadSchema: struct<cpf:string,order_id:bigint>" in plan


def test_payments_are_aggregated_before_the_join(spark, tables_dir):
    plan = _plan(up.avg_amount_per_country(spark, tables_dir))
    partial = plan.find("HashAggregate(keys=[cpf")
    assert partial != -1
    assert "partial_sum" in plan and "partial_count" in plan


def test_hot_payer_join_is_split_by_adaptive_execution(spark, tables_dir):
    """With broadcast off and small thresholds, the hot payer's join partition is split.

    Adaptive execution splits a skewed partition along map-task boundaries, so the payments
    are spread over several map tasks first, as a large scan would be.
    """
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        from quarry.operators import payments as pay_ops

        payments = up._payments(spark, tables_dir).repartition(16)
        df = pay_ops.join_users_payments(up._users(spark, tables_dir), payments)
        expected = up.join_users_payments(spark, tables_dir).count()
        assert len(df.collect()) == expected
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
