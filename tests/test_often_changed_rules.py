"""Rules with more states than a join should carry give the same values by a scan in time order."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tributary.operators import enrich
from tributary.plans import enrichment as EN
from tributary.plans import expected_sql as R


@pytest.mark.parametrize("job,sql", [(EN.category_hourly_impressions, R.CATEGORY_HOURLY_SQL), (EN.rule_lookup_retry_job, R.RULE_RETRY_SQL)],
                         ids=["at arrival", "with retries"])
def test_scan_equals_join(spark, sf_small, odd_dir, monkeypatch, job, sql):
    monkeypatch.setattr(enrich, "JOINED_STATES", 0)
    for folder in (sf_small, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_a_busy_key_with_thousands_of_states(spark):
    """Made up: one key holds nearly all states and events, so it spans every task."""
    second = lambda n: F.timestamp_seconds(n)
    states = spark.range(5000).select(F.lit("busy").alias("rule_key"), second(F.col("id") * 10).alias("valid_from"),
                                      F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("rule_value"))
    events = spark.range(20000).select("id", F.when(F.col("id") % 100 > 0, "busy").alias("entry"), second(F.col("id") * 3 - 30).alias("at"))
    got = {r.id: r.rule_value for r in enrich.value_at(events, states, "entry", "at").collect()}
    state = lambda i: min((i * 3 - 30) // 10, 4999)
    assert got == {i: str(state(i)) if i % 100 and i >= 10 and state(i) % 7 else None for i in range(20000)}
