import glob
import os

import pytest

from martwright.plans import jobs, retail
from martwright.schema import LINE_SCHEMA
from martwright.sources.publish import read_published
from tests.builders import catalog, raw_lines

# Made-up lines: one passing, one with a missing customer.
MIXED = [
    {"order_id": "a", "customer_id": "1", "product_id": "1", "store_id": "1", "quantity": "1", "unit_price": "5", "order_date": "2025-01-01"},
    {"order_id": "b", "customer_id": None, "product_id": "1", "store_id": "1", "quantity": "1", "unit_price": "5", "order_date": "2025-01-01"},
]


def _paths(workdir):
    return f"{workdir}/staging", f"{workdir}/quarantine", f"{workdir}/report"


def test_clean_rerun_empties_the_quarantine(spark, workdir):
    products = catalog(spark, [1])
    staging, quarantine, report = _paths(workdir)
    first = jobs.run_quality(spark, raw_lines(spark, MIXED), products, staging, quarantine, report, [f"{workdir}/in"])
    assert first.collect()[0]["failed_rows"] == 1
    second = jobs.run_quality(spark, raw_lines(spark, MIXED[:1]), products, staging, quarantine, report, [f"{workdir}/in"])
    assert second.collect()[0]["failed_rows"] == 0
    assert spark.read.parquet(quarantine).count() == 0
    assert spark.read.parquet(staging).count() == 1


def test_rerun_gives_identical_tables(spark, workdir):
    products = catalog(spark, [1])
    staging, quarantine, report = _paths(workdir)
    for _ in range(2):
        jobs.run_quality(spark, raw_lines(spark, MIXED * 3), products, staging, quarantine, report, [])
    assert sorted(map(tuple, spark.read.parquet(staging).collect())) == sorted([tuple(MIXED[0].get(f.name) for f in LINE_SCHEMA.fields)] * 3)


def test_outputs_may_not_overlap_inputs(spark, workdir):
    with pytest.raises(ValueError):
        jobs.run_quality(spark, raw_lines(spark, MIXED), catalog(spark, [1]), f"{workdir}/in/staging", f"{workdir}/q", f"{workdir}/r", [f"{workdir}/in"])


def test_empty_star_build(spark, workdir):
    staged = retail.staged_lines(retail.flag_lines(raw_lines(spark, []), catalog(spark, [1])))
    _, counts = jobs.run_star_build(spark, staged, f"{workdir}/star", [])
    assert counts == dict.fromkeys(jobs.STAR_TABLES, 0)
    tables = read_published(spark, f"{workdir}/star")
    assert dict(tables["fact_sales"].dtypes)["unit_price"] == "decimal(12,2)"


def test_star_build_is_stable_on_rerun(spark, workdir):
    lines = raw_lines(spark, MIXED + [dict(MIXED[0], order_id="c", order_date="2025-01-03", unit_price="7")])
    staged = retail.staged_lines(retail.flag_lines(lines, catalog(spark, [1])))
    root = f"{workdir}/star"
    jobs.run_star_build(spark, staged, root, [])
    first = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_published(spark, root).items()}
    jobs.run_star_build(spark, staged, root, [])
    second = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_published(spark, root).items()}
    assert first == second
