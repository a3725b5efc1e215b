"""What happens before and between the stages of a report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.operators.history import check_history
from martwright.operators.joins import NULL_KEY_BUCKETS, left_lookup
from martwright.plans import analytics, quality_reports, star_reports

REPORTS = [
    star_reports.fact_sales,
    star_reports.as_of_product,
    star_reports.revenue_by_tier,
    quality_reports.unparseable_values,
    quality_reports.catalog_mismatch,
    quality_reports.orphan_product_rows,
    analytics.late_revenue_restatement,
    analytics.revenue_by_region_month,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_building_a_report_reads_no_rows(spark, data_dir, report):
    """A parquet footer may be read for the schema; that job has one task and no shuffle."""
    sc = spark.sparkContext
    group = f"plan-{report.__name__}"
    sc.setJobGroup(group, group)
    try:
        report(spark, f"{data_dir}/sf0.001")
        tracker = sc.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        names = {tracker.getStageInfo(s).name.split(" at ")[0] for s in stages if tracker.getStageInfo(s)}
        assert names <= {"parquet"}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_rows_without_a_key_are_spread_by_the_other_columns(spark):
    left = spark.range(3000).select(F.lit(None).cast("int").alias("store_id"), "id")
    right = spark.createDataFrame([(1, "North")], "store_id int, region string")
    joined = left_lookup(left, right, ["store_id"])
    assert joined.where("region is null").count() == 3000
    salt = F.pmod(F.xxhash64("store_id", "id"), F.lit(NULL_KEY_BUCKETS))
    assert left.select(salt).distinct().count() > NULL_KEY_BUCKETS / 2


def _day(n):
    return dt.date(2025, 1, n)


GOOD = [(1, 1, 10, "a", _day(1), _day(4), 0), (1, 2, 11, "b", _day(5), None, 1)]
BROKEN = {
    "gap": [GOOD[0], (1, 2, 11, "b", _day(6), None, 1)],
    "overlap": [GOOD[0], (1, 2, 11, "b", _day(4), None, 1)],
    "two open versions": [(1, 1, 10, "a", _day(1), None, 1), GOOD[1]],
    "no open version": [GOOD[0], (1, 2, 11, "b", _day(5), _day(9), 0)],
    "wrong number": [GOOD[0], (1, 3, 11, "b", _day(5), None, 1)],
    "wrong flag": [GOOD[0], (1, 2, 11, "b", _day(5), None, 0)],
    "equal neighbours": [GOOD[0], (1, 2, 11, "a", _day(5), None, 1)],
    "repeated surrogate": [GOOD[0], (1, 2, 10, "b", _day(5), None, 1)],
    "no surrogate": [GOOD[0], (1, 2, None, "b", _day(5), None, 1)],
}


@pytest.mark.parametrize("fault", [None, *BROKEN])
def test_each_broken_history_is_found(spark, fault):
    rows = (BROKEN[fault] if fault else GOOD) + [(2, 1, 99, "a", _day(1), None, 1)]
    names = "k int, version int, sk int, tier string, valid_from date, valid_to date, is_current int"
    found = check_history(spark.createDataFrame(rows, names), ["k"], ["tier"], "version", "sk").collect()
    assert {r.k: r.violation for r in found} == {1: fault is not None, 2: False}
