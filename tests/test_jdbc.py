"""Database round trips on an embedded in-memory Derby database (no server)."""

import uuid
from quarry.plans import users_payments as up
from quarry.sources import files
from quarry.sources.tables import read_table

DECIMALS = "average_rating DECIMAL(31,18), total_earnings DECIMAL(31,18)"


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_summaries_of_two_dates_collect_under_one_root(spark, small_dir, tmp_path):
    root = str(tmp_path)
    rows = [up.users_payments_summary(spark, small_dir, ds, root).count() for ds in ("2025-01-01", "2025-01-02")]
    assert [files.read_dated_parquet(spark, f"{root}/analysis", ds).count() for ds in ("2025-01-01", "2025-01-02")] == rows
