from martwright.streaming import current_counters, line_stream, start_quality_counters
from tests.builders import catalog, raw_lines


def _arrive(spark, folder, rows):
    raw_lines(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_duplicates_across_batches_and_restarts(spark, workdir):
    # Made-up lines arriving in three files; ids repeat only across files.
    arrivals, out, checkpoint = f"{workdir}/in", f"{workdir}/out", f"{workdir}/checkpoint"
    products = catalog(spark, [1])
    line = {"customer_id": "1", "product_id": "1", "store_id": "1"}
    _arrive(spark, arrivals, [dict(line, order_id="a"), dict(line, order_id=None), dict(line, order_id="b")])
    start_quality_counters(line_stream(spark, arrivals), products, out, checkpoint).awaitTermination()
    first = current_counters(spark, out).collect()[0]
    assert (first["total_rows"], first["duplicate_order_ids"], first["null_order_id"]) == (3, 0, 1)

    _arrive(spark, arrivals, [dict(line, order_id="a"), dict(line, order_id=None)])
    _arrive(spark, arrivals, [dict(line, order_id="a"), dict(line, order_id=None), dict(line, order_id="c", product_id="9")])
    start_quality_counters(line_stream(spark, arrivals), products, out, checkpoint).awaitTermination()
    row = current_counters(spark, out).collect()[0].asDict()
    assert row == {
        "total_rows": 8,
        "null_order_id": 3,
        "null_customer_id": 0,
        "null_product_id": 0,
        "null_store_id": 0,
        "duplicate_order_ids": 2,
        "invalid_product_ids": 1,
        "passed_rows": 4,
        "failed_rows": 4,
    }


def test_order_ids_are_counted_by_spark_alone(spark, workdir):
    # One made-up line; a Python function called for each id would be slow on many ids.
    _arrive(spark, f"{workdir}/in", [{"order_id": "a"}])
    query = start_quality_counters(line_stream(spark, f"{workdir}/in"), catalog(spark, [1]), f"{workdir}/out", f"{workdir}/checkpoint")
    query.awaitTermination()
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
