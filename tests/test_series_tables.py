"""Series are kept in buckets of asset and hour, where scans over them need no shuffle of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ashsense.operators import scan
from ashsense.plans import telemetry


def _telemetry(spark, minutes):
    start = dt.datetime(2026, 3, 1, 6, 0, 3, tzinfo=dt.timezone.utc)
    rows = [(1, start + dt.timedelta(minutes=m), i, float(i), None, None) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "asset_id long, ts timestamp, row_no long, speed double, lab_yield double, lab_p_loi double")


def test_grouping_by_asset_and_hour_needs_no_shuffle(spark, sf0001):
    hours = telemetry.clean_hours(spark, sf0001).groupBy("asset_id", scan.HOUR).agg(F.max("ts"))
    assert "Exchange" not in hours._jdf.queryExecution().executedPlan().toString()


def test_a_gap_of_hours_is_filled_with_the_next_anchor(spark):
    """Made-up readings, a minute apart, with a pause of four hours."""
    loaded = _telemetry(spark, [*range(5), *range(245, 250)])
    repaired = telemetry.repair_cadence(loaded)
    copied = [(r.us // 10**6, r.speed) for r in repaired.select(F.unix_micros("ts").alias("us"), "speed").collect() if r.us % 10**7 == 0]
    # Anchors are rows 0, 1, 5 and 6, and the grid starts at 06:00:00.
    first = int(dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc).timestamp())
    anchors = [(0, 0), (60, 1), (245 * 60, 5), (246 * 60, 6)]
    expected = [(first + s, float(next(row for at, row in anchors if s <= at + 3))) for s in range(0, 246 * 60 + 1, 10)]
    assert sorted(copied) == expected
    assert repaired.count() == len(expected) + 10
