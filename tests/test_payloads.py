import pytest

from quarry.plans import payloads as pl
from tests.compare import assert_matches_sql

CASES = [
    (pl.extract_prices, pl.EXTRACT_PRICES_SQL),
    (pl.build_price_map, pl.BUILD_PRICE_MAP_SQL),
    (pl.stamp_iso_timestamp, pl.STAMP_ISO_TIMESTAMP_SQL),
    (pl.price_snapshots, pl.PRICE_SNAPSHOTS_SQL),
    (pl.price_payload_quarantine, pl.PRICE_PAYLOAD_QUARANTINE_SQL),
    (pl.latest_price_per_coin, pl.LATEST_PRICE_PER_COIN_SQL),
    (pl.daily_payload_outcomes, pl.DAILY_PAYLOAD_OUTCOMES_SQL),
    (pl.price_snapshot_daily_stats, pl.PRICE_SNAPSHOT_DAILY_STATS_SQL),
    (pl.price_report_lines, pl.PRICE_REPORT_LINES_SQL),
    (pl.parse_roster, pl.PARSE_ROSTER_SQL),
    (pl.payload_fallback, pl.PAYLOAD_FALLBACK_SQL),
    (pl.explode_roster, pl.EXPLODE_ROSTER_SQL),
    (pl.format_messages, pl.FORMAT_MESSAGES_SQL),
    (pl.roster_messages, pl.ROSTER_MESSAGES_SQL),
    (pl.write_report_lines, pl.WRITE_REPORT_LINES_SQL),
    (pl.roster_count_mismatch, pl.ROSTER_COUNT_MISMATCH_SQL),
    (pl.people_per_craft, pl.PEOPLE_PER_CRAFT_SQL),
    (pl.crew_roster_history, pl.CREW_ROSTER_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)
