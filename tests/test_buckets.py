import glob
import os

from martwright.plans import retail
from martwright.sources.buckets import BucketedTables
from tests.builders import staged


def _lines(spark, rows):
    """Conformed lines from made-up (product, price, day) rows."""
    return retail.conform(staged(spark, [("o", "1", str(p), "1", "1", price, day) for p, price, day in rows]))


def _folders(tables, name):
    return {b: f for row in tables._newest() if row["table_name"] == name for b, f in row["folders"].items()}


def test_a_stopped_update_shows_nothing(spark, workdir):
    tables = BucketedTables(spark, f"{workdir}/t", ["id"], 4)
    tables.replace({"a": spark.range(10)})
    try:
        tables.replace({"a": spark.range(99).selectExpr("if(id = 50, raise_error('stopped halfway'), id) as id")})
    except Exception as error:
        assert "stopped halfway" in str(error)
    assert tables.read()["a"].count() == 10
