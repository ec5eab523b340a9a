import math
import os
import tempfile

from realtyflow.columns import SILVER_LISTINGS_SCHEMA
from realtyflow.sources.csv_io import read_csv, readback_counts, write_csv


def test_roundtrip_keeps_doubles_nulls_nan_and_duplicates(spark):
    rows = [(-121.1181, 34.4431, 1, 0, 10100.37), (-121.1181, 34.4431, 1, 0, 10100.37),
            (None, 0.1, None, 2, float("nan")), (1e-7, 123456789.123, 3, 3, 452600.375)]
    df = spark.createDataFrame(rows, SILVER_LISTINGS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="rf-test-"), "listings")
    write_csv(df, path)
    write_csv(df, path)  # overwrite: only the second write remains
    back = read_csv(spark, path, schema=SILVER_LISTINGS_SCHEMA).collect()

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)
    counts = readback_counts(spark, {"listings": path}).first()
    assert (counts["rows"], counts["columns"]) == (4, 5)


def test_single_file_keeps_order(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(50)], "k int, v double").repartition(5).orderBy("k")
    path = os.path.join(tempfile.mkdtemp(prefix="rf-test-"), "report")
    write_csv(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert [r["k"] for r in read_csv(spark, path, schema="k int, v double").collect()] == list(range(50))
