"""Properties of the history and point-in-time operators on generated input."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators.history import check_history, scd2, version_days
from martwright.operators.joins import as_of_join
from martwright.schema import LINE_SCHEMA
from martwright.plans import retail

DAY0 = dt.date(2025, 1, 1)

daily_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40), st.sampled_from([None, Decimal("1.00"), Decimal("2.00"), Decimal("3.00")])),
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _daily(spark, rows):
    return spark.createDataFrame(
        [(k, DAY0 + dt.timedelta(days=d), v) for k, d, v in rows], "k bigint, day date, v decimal(12,2)"
    )


@SLOW
@given(rows=daily_rows)
def test_history_invariants(spark, rows):
    versions = scd2(_daily(spark, rows), ["k"], "day", ["v"], "version").withColumn("key", F.concat_ws("|", "k", "valid_from"))
    assert check_history(versions, ["k"], ["v"], "version", "key").where("violation").count() == 0
    got = versions.groupBy("k").agg(F.count_if(F.col("is_current") == 1).alias("c")).collect()
    assert all(r["c"] == 1 for r in got)
    assert {r["k"] for r in got} == {k for k, _, _ in rows}


@SLOW
@given(rows=daily_rows, probes=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(-3, 45))), max_size=30))
def test_point_in_time_strategies_agree(spark, rows, probes):
    versions = scd2(_daily(spark, rows), ["k"], "day", ["v"], "version")
    facts = spark.createDataFrame(
        [(i, k, None if d is None else DAY0 + dt.timedelta(days=d)) for i, (k, d) in enumerate(probes)], "id int, k bigint, day date"
    )
    ranged = as_of_join(facts, versions, ["k"], "day", ["version", "v"], strategy="range")
    carried = as_of_join(facts, versions, ["k"], "day", ["version", "v"], strategy="carry")
    assert ranged.count() == len(probes)
    assert sorted(map(tuple, ranged.collect()), key=str) == sorted(map(tuple, carried.collect()), key=str)
    days = version_days(_daily(spark, rows), ["k"], "day", ["v"], "version")
    on_days = facts.join(days.select("k", "day", F.col("version").alias("dv")), ["k", "day"])
    joined = on_days.join(ranged.select("id", "version"), "id")
    assert joined.where(~F.col("dv").eqNullSafe(F.col("version"))).count() == 0


lines = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "3", " 4", "x"]),
        st.sampled_from(["1", "2", "5"]),
        st.sampled_from(["1", "3", "-2", "abc"]),
        st.sampled_from(["10.00", "-5.50", "N/A", "99.99"]),
        st.sampled_from(["2025-01-01", "2025-01-02", "2025-01-05", "2025-02-30"]),
    ),
    max_size=30,
)


@SLOW
@given(rows=lines, parts=st.integers(1, 5))
def test_fact_keeps_lines_and_money_whatever_the_partitioning(spark, rows, parts):
    staged = spark.createDataFrame(
        [(f"o{i}", c, p, "n", "c", "1", "online", q, price, d) for i, (c, p, q, price, d) in enumerate(rows)], LINE_SCHEMA
    ).repartition(parts)
    conformed = retail.conform(staged)
    fact = retail.fact_sales(conformed)
    assert fact.count() == len(rows)
    def total(df):
        return df.agg(F.sum("total_amount")).collect()[0][0]

    assert total(fact) == total(conformed)
    by_dims = retail.fact_from_dimensions(conformed, retail.product_dimension(conformed), retail.customer_dimension(conformed))
    assert sorted(map(tuple, by_dims.collect()), key=str) == sorted(map(tuple, fact.collect()), key=str)


# Printable text without line breaks: landing lines are one line each.
landing_text = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12),
    st.sampled_from(['a,b', '"q"', " pad ", "\t", "Café", "Café", "x\\y", "''"]),
)
