from pathlib import Path

import pytest
from martwright.streaming import  line_stream, start_daily_revenue, start_landing_ingest
from tests.builders import catalog, raw_lines


@pytest.mark.parametrize("start, table", [(start_landing_ingest, "staging"), (start_daily_revenue, "added")])
def test_a_small_batch_is_written_by_few_tasks(spark, workdir, start, table):
    # Made-up lines of two batches, with a catalog that is joined by a shuffle.
    arrivals, out = f"{workdir}/arrivals", f"{workdir}/out"
    for batch in range(2):
        lines = [{"order_id": f"{batch}-{n}", "customer_id": "1", "product_id": str(n), "store_id": "1", "order_date": f"2025-01-{n:02}"} for n in range(1, 29)]
        raw_lines(spark, lines).coalesce(1).write.mode("append").parquet(arrivals)
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        start(line_stream(spark, arrivals), catalog(spark, range(1, 29)), out, f"{workdir}/checkpoint").awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert all(1 <= len(list(Path(out).glob(f"{table}/batch_id={batch}/*.parquet"))) <= 4 for batch in range(2))
