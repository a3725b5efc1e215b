from martwright.plans import retail
from martwright.plans.recovery import recoverable_lines
from tests.builders import catalog, raw_lines


def test_what_can_be_recovered_and_by_what(spark):
    # Made-up product ids; 12 is in the catalog and 900 in a later load.
    expected = {"0012": "repair", " 12 ": "repair", "12.0": "repair", "900": "catalog", "0900": "both", "900.0": "both"}
    lost = ["901", "-12", "12.5", "x", "", "99999999999999999999", "12.00"]
    rows = [{"order_id": p, "customer_id": "1", "product_id": p, "store_id": "1"} for p in [*expected, *lost, "12"]]
    rows.append({"order_id": "no store", "customer_id": "1", "product_id": "900"})
    flagged = retail.flag_lines(raw_lines(spark, rows), catalog(spark, [12]))
    got = recoverable_lines(retail.quarantined_lines(flagged), catalog(spark, [12]), catalog(spark, [12, 900])).collect()
    assert {r["order_id"]: r["recovered_by"] for r in got} == expected
    assert {r["product_id"] for r in got} == {"12", "900"} and len(got) == len(expected)
