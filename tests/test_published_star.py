"""Every report gives the same rows over a published star as over the raw lines."""

import inspect

import pytest

from martwright.plans import analytics, baskets, deliveries, jobs, quality_reports, recovery, star_reports, trends
from martwright.plans.warehouse import Warehouse

REPORTS = [
    fn
    for module in (quality_reports, star_reports, analytics, baskets, deliveries, recovery, trends)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and "warehouse" in inspect.signature(fn).parameters and name != "landing_preview"
]


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    root = f"{data_dir}/odd"
    star = str(tmp_path_factory.mktemp("star"))
    jobs.run_star_build(spark, Warehouse(spark, root).staged, star, [root])
    return root, Warehouse.over_published(spark, root, star)


@pytest.mark.parametrize("report", REPORTS, ids=[fn.__name__ for fn in REPORTS])
def test_report_over_published_star(spark, published, report):
    root, stored = published
    got = sorted(map(tuple, report(spark, root, warehouse=stored).collect()), key=str)
    want = sorted(map(tuple, report(spark, root).collect()), key=str)
    assert got == want
