from pyspark.sql import functions as F

from realtyflow.operators.binning import equal_width_bins
from realtyflow.operators.grid import build_grid, place_on_grid


def test_bins_follow_pandas_cut(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 17)], "x int")
    got = [r["b"] for r in equal_width_bins(df, "x", 15, "b").orderBy("x").collect()]
    assert got == [0, 0] + list(range(1, 15))


def test_bins_constant_and_null(spark):
    df = spark.createDataFrame([(4,), (4,), (None,)], "x int")
    got = sorted((r["x"] is None, r["b"]) for r in equal_width_bins(df, "x", 15, "b").collect())
    assert got == [(False, 7), (False, 7), (True, None)]


def test_bins_match_pandas_on_random_data(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(3)
    x = rng.integers(0, 37, 500)
    expected = pd.cut(x, bins=15, labels=False)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(x)], "i int, x int")
    got = [r["b"] for r in equal_width_bins(df, "x", 15, "b").orderBy("i").collect()]
    assert got == list(expected)


def _extent(spark):
    return spark.createDataFrame([(0.0, 29.0, 0.0, 29.0)], "lat_lo double, lat_hi double, lon_lo double, lon_hi double")


def test_cells_on_and_off_the_grid(spark):
    pts = [(1.0, 1.0), (1.5, 1.0), (1.0, 1.5), (29.0, 29.0), (0.0, 1.0), (1.0, 0.0), (30.0, 1.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "longitude double, latitude double")
    got = [r["district_number"] for r in place_on_grid(df, _extent(spark)).collect()]
    assert got == [1, 2, 30, 841, None, None, None, None]


def test_cells_equal_a_range_join(spark):
    import numpy as np

    extent = spark.createDataFrame([(32.0, 43.0, -126.0, -114.0)],
                                   "lat_lo double, lat_hi double, lon_lo double, lon_hi double")
    grid = build_grid(extent)
    edges_lat = [r["lat_low"] for r in grid.select("lat_low").distinct().collect()]
    edges_lon = [r["lon_low"] for r in grid.select("lon_low").distinct().collect()]
    rng = np.random.default_rng(11)
    # Points exactly on every edge and next to them, plus random points.
    pts = [(lo, la) for lo in edges_lon[:10] for la in edges_lat[:10]]
    pts += [(float(a), float(b)) for a, b in zip(rng.uniform(-127, -113, 300), rng.uniform(31, 44, 300))]
    df = spark.createDataFrame(pts, "longitude double, latitude double").withColumn("id", F.monotonically_increasing_id())
    placed = place_on_grid(df, extent).select("id", "district_number", "district_plt_lat", "district_plt_lon")
    joined = df.join(
        grid,
        (df.latitude > grid.lat_low) & (df.latitude <= grid.lat_high)
        & (df.longitude > grid.lon_low) & (df.longitude <= grid.lon_high),
        "left",
    ).select("id", "district_number", "district_plt_lat", "district_plt_lon")
    assert sorted(placed.collect()) == sorted(joined.collect())
    assert grid.count() == 841
