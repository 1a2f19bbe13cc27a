"""One export speaks for each branch and day."""

from __future__ import annotations

from datetime import datetime

from sparkboard.operators import history

LINES = "export_id bigint, row_no int, match_key string, apertura_ts timestamp_ntz"
FILES = "export_id bigint, file_name string, modified_at timestamp_ntz, size_bytes bigint, period_start timestamp_ntz, period_end timestamp_ntz"


def day(number, hour=0):
    return datetime(2025, 3, number, hour)


def test_a_day_comes_from_one_export(spark):
    files = spark.createDataFrame([
        (1, "week", day(10), 1, day(1), day(7)), (2, "month", day(20), 1, day(1), None),
        (3, "week 2", day(20), 1, day(1), day(3)), (4, "week", day(1), 1, day(1), day(7))], FILES)
    lines = spark.createDataFrame([
        (1, 1, "a", day(2)), (1, 2, "a", day(5)), (1, 3, "b", day(2)),  # replaced where a later file has the day
        (2, 1, "a", day(2)), (2, 2, "a", day(2, 9)),  # as new as export 3, which has the larger id
        (3, 1, "a", day(2)), (3, 1, "a", day(2)), (3, 2, "a", day(3, 8)), (3, 3, "a", None),
        (1, 4, "a", day(9)),  # after the period: late, stays beside export 2
        (2, 3, "a", day(9)), (4, 1, "b", day(6))], LINES)
    kept = history.one_export_per_day(history.current_lines(lines, files), files)
    assert sorted((r.export_id, r.row_no, r.late) for r in kept.collect()) == [
        (1, 2, False), (1, 3, False), (1, 4, True), (2, 3, False), (3, 1, False), (3, 2, True)]
    assert history.one_export_per_day(lines.limit(0), files).count() == 0


def test_only_days_of_both_years_are_compared(spark):
    rows = [("a", datetime(2024, 2, 28), 10.0, False), ("a", datetime(2024, 2, 29), 99.0, False), ("a", datetime(2024, 3, 1), 4.0, False),
            ("a", datetime(2024, 3, 2), 7.0, True), ("a", datetime(2024, 3, 3), None, False),
            ("a", datetime(2025, 2, 28), 15.0, False), ("a", datetime(2025, 3, 1), 1.0, False), ("a", datetime(2025, 3, 1, 9), 2.0, True),
            ("a", datetime(2025, 3, 2), 50.0, False), ("a", datetime(2025, 3, 3), 3.0, False), ("b", datetime(2025, 3, 1), 5.0, False)]
    lines = spark.createDataFrame(rows, "match_key string, apertura_ts timestamp_ntz, total_num double, late boolean")
    assert sorted(tuple(r) for r in history.like_for_like(lines).collect()) == [
        ("a", "2025-02", 1, 1, 15.0, 1, 10.0, 1.5), ("a", "2025-03", 2, 3, 6.0, 2, 4.0, 1.5)]
