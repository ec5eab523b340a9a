import datetime as dt

import pytest
from pyspark.sql import functions as F

from realtyflow.operators.market import weekly_movement
from realtyflow.operators.monthly_report import refresh_month
from realtyflow.plans.market import refresh_report

SCHEMA = "agency string, listing_id long, source_file string, exported_at timestamp, landed_at timestamp, price double"


def _row(listing, exported, landed, price, agency="a"):
    return agency, listing, f"{agency} {exported}", dt.datetime(2026, *exported), dt.datetime(2026, *landed, 12), price


#: Made-up exports; two land a month or more late.
ROWS = [
    _row(1, (1, 5), (1, 5), 100.0), _row(2, (1, 5), (1, 5), None), _row(3, (1, 5), (1, 6), float("nan"), "b"),
    _row(1, (1, 26), (1, 31), 90.0), _row(1, (1, 26), (1, 31), 95.0), _row(2, (1, 26), (1, 31), 50.0),
    _row(1, (2, 2), (2, 2), 120.0), _row(4, (2, 2), (2, 2), 70.0), _row(2, (1, 19), (2, 3), 60.0), _row(1, (2, 9), (2, 9), None),
    _row(1, (4, 6), (4, 6), 110.0), _row(3, (4, 6), (4, 6), 10.0, "b"), _row(1, (1, 5), (4, 7), 80.0), _row(1, (4, 6), (4, 6), 110.0),
]


def _rows(table):
    return sorted(map(tuple, table.select("agency", "week", "on_sale", "new", "gone", "cheaper", "dearer", "median_price").collect()))


def test_report_follows_late_exports_and_can_be_repeated(spark, tmp_path):
    exports, folder = spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "market")
    months = [dt.date(2026, m, 1) for m in (1, 2, 4)]
    runs = sorted(map(tuple, refresh_report(exports, folder).select("month", "files", "rows", "added", "changed").collect()))

    known, expected = {}, []
    for month in months:
        so_far = exports.filter(f"landed_at < add_months(date'{month}', 1)")
        report = {r[:2]: r[2:] for r in _rows(weekly_movement(so_far))}
        assert _rows(spark.read.parquet(f"{folder}/report/month={month}")) == sorted(k + v for k, v in report.items())
        taken = [r for r in ROWS if r[4].month == month.month]
        changed = sum(known[k] != report[k] for k in known)
        expected.append((month, len({r[2] for r in taken}), len(taken), len(report) - len(known), changed))
        known = report
    assert runs == expected and runs[1][4] and runs[2][4]

    refresh_month(exports.filter("month(landed_at) = 2"), folder, months[1], months[0])
    refresh_month(exports.filter("month(landed_at) = 4"), folder, months[2], months[1])
    assert _rows(spark.read.parquet(f"{folder}/report/month={months[2]}")) == sorted(k + v for k, v in known.items())


def test_result_does_not_read_the_exports_again(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/exports")
    result = refresh_report(spark.read.parquet(f"{tmp_path}/exports"), f"{tmp_path}/market")
    assert [r.rows for r in result.orderBy("month").collect()] == [6, 4, 4]
    assert not [file for file in result.inputFiles() if "/exports/" in file]


def test_a_month_without_exported_weeks_is_refused(spark, tmp_path):
    exports, month = spark.createDataFrame(ROWS, SCHEMA), dt.date(2026, 3, 1)
    unknown = exports.withColumn("exported_at", F.lit(None).cast("timestamp"))
    for landed in (exports.filter("month(landed_at) = 3"), unknown):
        with pytest.raises(ValueError, match="no exports landed"):
            refresh_month(landed, str(tmp_path), month, None)


def test_no_exports_give_no_runs(spark, tmp_path):
    assert refresh_report(spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_later_weeks_alone_equal_those_of_the_whole_report(spark):
    exports = spark.createDataFrame(ROWS, SCHEMA)
    for since in (dt.date(2026, 1, 26), dt.date(2026, 2, 2), dt.date(2026, 4, 6)):
        assert _rows(weekly_movement(exports, F.lit(since))) == [r for r in _rows(weekly_movement(exports)) if r[1] >= since]
