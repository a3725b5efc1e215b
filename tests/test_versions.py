import os

import pytest
from pyspark.sql import functions as F
from martwright.sources.publish import Publisher, read_published


def _table(spark, rows):
    return spark.createDataFrame(rows, "id int, a int, b string")


def test_publisher_keeps_its_newest_versions_readable(spark, workdir):
    root = f"{workdir}/star"
    other = Publisher(spark, root).publish({"t": spark.range(99)})[0]
    publisher = Publisher(spark, root, keep=2)
    opened = []
    for n in range(1, 5):
        publisher.publish({"t": spark.range(n), "u": spark.range(n)})
        # The version before stays readable for a reader that opened it earlier.
        assert all(t.count() == n - 1 for t in opened)
        opened = list(read_published(spark, root).values())
    assert [read_published(spark, root, v)["t"].count() for v in publisher.versions] == [3, 4]
    assert set(os.listdir(f"{root}/versions")) == {other, *publisher.versions}


def test_leftovers_of_a_stopped_publication_are_deleted(spark, workdir):
    publisher = Publisher(spark, f"{workdir}/star", keep=1)
    publisher.publish({"t": spark.range(3)})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped halfway")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        publisher.publish({"t": spark.range(5), "u": broken})
    assert os.listdir(f"{workdir}/star/versions") == publisher.versions
    assert read_published(spark, f"{workdir}/star")["t"].count() == 3
