import datetime as dt

import pytest
from realtyflow.streaming.stock_stream import current_stock, dealt_by_listing, listing_states, merge_states

SCHEMA = "agency string, listing_id long, exported_at timestamp, longitude double, latitude double, Rooms int, Bedrooms int, price string"


def _day(n):
    return dt.datetime(2026, 1, n)


#: Rows of three export files; the last one lands late.
LANDED = [
    [("a", 1, _day(5), 1.0, 1.0, 3, 1, "200,5"), ("a", 2, _day(5), 1.0, 1.0, 3, 1, "90"), ("b", 1, _day(5), None, 2.0, 1, 1, "7")],
    [("a", 1, _day(12), 1.0, 1.0, None, 1, "POA"), ("a", 1, _day(12), 1.0, 1.0, 4, 1, "NaN"), ("a", 1, _day(12), 1.0, 1.0, 4, 1, "150")],
    [("a", 1, _day(1), 9.0, 9.0, 9, 9, "999"), ("b", 1, _day(5), None, 2.0, 1, 1, "7")],
]
CURRENT = [
    ("a", 1, _day(1), _day(12), 1.0, 1.0, 4, 1, 150.0),
    ("a", 2, _day(5), _day(5), 1.0, 1.0, 3, 1, 90.0),
    ("b", 1, _day(5), _day(5), None, 2.0, 1, 1, 7.0),
]


def test_stored_states_are_brought_together_before_they_are_sorted(spark, tmp_path):
    for level in (0, 1):
        states = merge_states(listing_states(spark.createDataFrame(LANDED[level], SCHEMA)))
        states.write.parquet(f"{tmp_path}/level={level}")
    merged = current_stock(dealt_by_listing(spark.read.parquet(str(tmp_path))))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
