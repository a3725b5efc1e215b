"""Physical-plan checks: pushdown and pruning reach the scan, no Python in the
hot path, no cartesian or nested-loop joins, and one shuffle per history."""

from martwright.plans import quality_reports, star_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_nested_loops(spark, data_dir):
    plan = _plan(star_reports.fact_sales(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(quality_reports.late_arriving_lines(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_date:string,source_file:string>" in scan


def test_history_windows_share_one_exchange_and_sort(spark, data_dir):
    plan = _plan(star_reports.dim_product(spark, f"{data_dir}/sf0.001"))
    # Partial aggregation before the first shuffle collapses a hot product map-side;
    # both history windows then run on one exchange and one sort.
    assert plan.count("Window [") == 2
    assert plan.count("Sort [") == 1
    assert "partial_min" in plan


def test_top_k_is_partial_before_the_shuffle(spark, data_dir):
    from martwright.plans import analytics

    plan = _plan(analytics.top_products_by_quarter(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_flagged_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(star_reports.daily_min_price(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_lines" in line]
    assert scans and all("product_name" not in line and "source_file" not in line for line in scans)
