"""Reports without one fixed answer, checked against their stated bounds."""

import math

from pyspark.sql import functions as F

from martwright.plans import analytics, jobs, quality_reports
from martwright.plans.warehouse import Warehouse


def test_monthly_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["month"]: r["active_customers"] for r in analytics.monthly_active_customers(spark, root).collect()}
    est = analytics.approx_monthly_customers(spark, root).collect()
    assert {r["month"] for r in est} == set(exact)
    for r in est:
        assert abs(r["estimated_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_spend_percentiles_are_ranked_values(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    w = Warehouse(spark, root)
    clv = analytics.lifetime_values(w.fact_sales, w.dim_customer).where(F.col("current_tier").isNotNull())
    spends = {}
    for r in clv.select("current_tier", "lifetime_spend").collect():
        spends.setdefault(r[0], []).append(r[1])
    for row in analytics.approx_spend_percentiles(spark, root).collect():
        values = sorted(spends[row["tier"]])
        n = len(values)
        assert row["customers"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (row["tier"], col)


def test_preview_rows_come_from_the_table(spark, data_dir):
    root = f"{data_dir}/odd"
    preview = quality_reports.landing_preview(spark, root)
    rows = preview.collect()
    assert len(rows) == 5
    lines = Warehouse(spark, root).lines
    assert preview.schema == lines.schema
    for r in rows:
        cond = F.lit(True)
        for c in lines.columns:
            cond = cond & F.col(c).eqNullSafe(F.lit(r[c]))
        assert lines.where(cond).limit(1).count() == 1


def test_publication_reads_one_complete_version(spark, data_dir):
    rows = jobs.star_publish_atomic(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(r["table_name"] for r in rows) == sorted(jobs.STAR_TABLES)
    assert len({r["version"] for r in rows}) == 1
    assert all(r["row_count"] == r["rows_read"] for r in rows)
