"""Reports that read landing timestamps must not depend on the session time zone."""

import datetime as dt

import pytest

from martwright.plans import analytics, quality_reports
from tests.oracle import compare, duckdb_for


@pytest.fixture()
def far_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "report,sql",
    [
        (quality_reports.landing_file_audit, quality_reports.LANDING_FILE_AUDIT_SQL),
        (analytics.late_revenue_restatement, analytics.LATE_REVENUE_RESTATEMENT_SQL),
    ],
    ids=["landing_file_audit", "late_revenue_restatement"],
)
def test_landing_times_are_read_in_utc(spark, data_dir, far_time_zone, report, sql):
    root = f"{data_dir}/odd"
    problem = compare(report(spark, root), duckdb_for(root), sql)
    assert problem is None, problem
