"""Reports and jobs on a few landing rows, with the results written out by hand."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from realtyflow.plans import gold, jobs, market, silver, sinks
from realtyflow.sources.csv_io import read_csv

JANUARY = dt.datetime(2026, 1, 5)
FEED = "agency string, listing_id long, exported_at timestamp, longitude double, latitude double, Rooms int, Bedrooms int, price string"
AREAS = (
    "longitude double, latitude double, total_rooms double, total_bedrooms double, population double, "
    "median_income double, median_house_value double, ocean_proximity string"
)
LISTING_ROWS = [
    ("agency_a", 1, JANUARY, -120.5, 35.5, 2, 1, "100,0"),
    ("agency_a", 1, JANUARY, -120.5, 35.5, 2, 1, "100,0"),
    ("agency_a", 2, JANUARY, -120.5, 35.5, 2, 1, "300"),
    ("agency_b", 1, JANUARY, -118.5, 37.5, 4, 2, " 500,0"),
    ("agency_b", 2, JANUARY, None, 37.5, 4, None, "700"),
    ("agency_b", 3, JANUARY, 0.0, 0.0, 3, 2, "POA"),
]
AREA_ROWS = [
    (-120.0, 35.0, 1000.0, 200.0, 500.0, 3.0, 100000.0, "INLAND"),
    (-118.0, 37.0, 2000.0, 400.0, 900.0, 5.0, 300000.0, "NEAR BAY"),
    (-118.0, 37.0, 2000.0, 400.0, 900.0, 5.0, 300000.0, "NEAR BAY"),
    (-119.0, 36.0, None, 100.0, 100.0, 1.0, 900000.0, "INLAND"),
]
POINTS = [("agency_a", -120.0, 35.0), ("agency_b", -118.0, 37.0), ("agency_b", -118.0, 37.0), ("agency_b", None, 36.0)]
LOW = pytest.approx(500 / 3)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame(LISTING_ROWS, FEED).write.parquet(f"{folder}/listing_feed.parquet")
    spark.createDataFrame(AREA_ROWS, AREAS).write.parquet(f"{folder}/area_stats.parquet")
    points = spark.createDataFrame(POINTS, "agency string, longitude double, latitude double")
    points.write.parquet(f"{folder}/coverage_points.parquet")
    return folder


def _rows(df, *cols):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_band_reports(spark, root):
    assert _rows(gold.room_band_prices(spark, root)) == [(4.0, 600.0), (2.0, LOW)]
    assert _rows(gold.bedroom_band_prices(spark, root)) == [(2.0, 500.0), (1.0, LOW)]


@pytest.mark.parametrize("query, low", [(gold.cell_mean_price, LOW), (gold.cell_max_price, 300.0), (gold.cell_min_price, 100.0)])
def test_cell_prices(spark, root, query, low):
    # Latitudes 35 to 38 and longitudes -121 to -118 are split into 29 intervals each.
    cells = query(spark, root).orderBy("district_number")
    assert _rows(cells, "district_number", "price", "longitude", "latitude") == [(121, low, -120.5, 35.5), (721, 500.0, -118.5, 37.5)]


def test_values_by_proximity_are_sorted(spark, root):
    assert _rows(gold.value_by_proximity(spark, root)) == [("NEAR BAY", 300000.0), ("INLAND", 100000.0)]


def test_map_layers(spark, root):
    layers = _rows(gold.area_map_layers(spark, root).filter("x = -120"))
    assert sorted(layers) == [
        ("bedrooms", -120.0, 35.0, 4.0, 200.0),
        ("income", -120.0, 35.0, 3.0, 3.0),
        ("population", -120.0, 35.0, 5.0, 100000.0),
        ("rooms", -120.0, 35.0, 10.0, 1000.0),
    ]
    assert (None, 37.5, 0.07, 700.0) in _rows(gold.listing_price_map(spark, root))
    cells = gold.cell_price_maps(spark, root).filter("district_number = 721")
    assert sorted(_rows(cells, "layer", "size", "colour")) == [("max", 0.5, 500.0), ("mean", 2.5, 500.0), ("min", 0.5, 500.0)]


def test_previews_are_ranked(spark, root):
    assert _rows(silver.top_priced_listings(spark, root), "rank", "price") == [(1, 700), (2, 500), (3, 300), (4, 100), (5, 100)]
    assert _rows(silver.bottom_priced_listings(spark, root), "rank", "price") == [(1, 100), (2, 100), (3, 300), (4, 500), (5, 700)]


def test_highest_price_in_sql(spark, root):
    assert _rows(silver.max_price_sql(spark, root)) == [("listings", 700.0), ("listings_float", 700.0)]


def test_areas_at_covered_positions(spark, root):
    assert sorted(_rows(silver.coordinate_join(spark, root))) == sorted(AREA_ROWS[:2])


def test_quality_audit(spark, root):
    audit = {r["source"]: tuple(r)[1:] for r in silver.quality_audit(spark, root).collect()}
    assert audit == {
        "stocks_agency_a": (3, 2, 3),
        "stocks_agency_b": (3, 3, 2),
        "stocks_union": (6, 5, 5),
        "areas": (4, 3, 3),
        "coverage_agency_a": (1, 1, 1),
        "coverage_agency_b": (3, 2, 2),
        "coverage_union": (4, 3, 3),
    }


def test_column_profiles(spark, root):
    found = {(r["source"], r["column"]): r for r in silver.describe_columns(spark, root).collect()}
    price = found["listings", "price"]
    assert (price["count"], price["mean"], price["min"], price["max"]) == (5, 340.0, 100.0, 700.0)
    assert price["stddev"] == pytest.approx(68000**0.5)
    assert found["areas", "median_income"]["mean"] == pytest.approx(13 / 3)


def test_semicolon_folder_round_trip(spark, root):
    assert sorted(_rows(sinks.csv_sink_delimited(spark, root))) == sorted(AREA_ROWS[:3])


def test_box_figures_by_counting(spark, root):
    ranks = gold.box_figure_ranks(spark, root).filter("stage = 'before' and column = 'price'")
    assert sorted(_rows(ranks, "figure", "value", "below", "equal", "above")) == [
        ("high_whisker", 700.0, 4, 1, 0),
        ("low_whisker", 100.0, 0, 2, 3),
        ("median", 300.0, 2, 1, 2),
        ("q1", 100.0, 0, 2, 3),
        ("q3", 500.0, 3, 1, 1),
    ]


def test_box_figures_without_listings(spark, tmp_path):
    spark.createDataFrame([], FEED).write.parquet(f"{tmp_path}/listing_feed.parquet")
    boxes = _rows(gold.box_summary(spark, str(tmp_path)))
    assert len(boxes) == 4 and {b[2:] for b in boxes} == {(0, None, None, None, None, None, 0)}
    ranks = _rows(gold.box_figure_ranks(spark, str(tmp_path)))
    assert len(ranks) == 20 and {r[3:] for r in ranks} == {(None, 0, 0, 0)}


def test_silver_job_in_both_variants(spark, root, tmp_path):
    written = jobs.bronze_to_silver(spark, root, f"{tmp_path}/double")
    assert _rows(written) == [("listings", 6, 5), ("areas", 3, 8)]
    written = jobs.bronze_to_silver(spark, root, f"{tmp_path}/float", jobs.FLOAT_SILVER)
    assert _rows(written) == [("listings_raw", 6, 5), ("areas_raw", 3, 8)]
    prices = read_csv(spark, f"{tmp_path}/float/listings_raw", sep=";").select("price")
    assert sorted(r[0] for r in prices.collect() if r[0] is not None) == [100, 100, 300, 500, 700]


GOLD = {
    "mean_price_per_rooms": [(2, LOW), (4, 600.0)],
    "mean_price_per_bedrooms": [(None, 700.0), (1, LOW), (2, 500.0)],
    "address": [(None, 700.0), (1, LOW), (2, 500.0)],
    "most_house_per_rooms": [(4, 2), (2, 3)],
    "most_house_per_bedrooms": [(2, 1), (1, 3), (None, 1)],
    "rooms_per_price_range": [(4.0, 600.0), (2.0, LOW)],
    "bedrooms_per_price_range": [(2.0, 500.0), (1.0, LOW)],
    "median_house_value_per_location": [("NEAR BAY", 300000.0), ("INLAND", 100000.0)],
}


def test_whole_run_writes_every_report_and_can_be_repeated(spark, root, tmp_path):
    for _ in range(2):
        rows = {(r["layer"], r["table"]): r["rows"] for r in jobs.run_pipeline(spark, root, str(tmp_path)).collect()}
        assert rows["silver", "listings"] == 6 and rows["gold", "stocks_clean_initial_df"] == 5
        assert len(rows) == 14 and {t for layer, t in rows if layer == "gold"} == set(jobs.GOLD_TABLES)
        for table, expected in GOLD.items():
            assert rows["gold", table] == len(expected)
            found = {r[0]: r for r in _rows(read_csv(spark, f"{tmp_path}/gold/{table}"))}
            assert found == {r[0]: r for r in expected}
        for kind, low in (("mean", LOW), ("max", 300.0), ("min", 100.0)):
            cells = read_csv(spark, f"{tmp_path}/gold/{kind}_price_per_district").orderBy("district_number")
            assert _rows(cells, "district_number", "price") == [(121, low), (721, 500.0)]
    assert len(glob.glob(f"{tmp_path}/gold/address/*.csv")) == 1


def test_clean_listings_are_counted_without_another_read(spark, root, tmp_path):
    areas = spark.createDataFrame(AREA_ROWS, AREAS).dropna()
    # Equal prices are all trimmed, which leaves an empty clean table.
    for price, expected in ((F.col("Rooms") * 100.0, 6), (F.lit(100.0), 0)):
        listings = spark.createDataFrame(LISTING_ROWS, FEED).withColumn("price", price)
        rows = jobs.silver_to_gold(spark, listings, areas, f"{tmp_path}/{expected}")
        assert dict(_rows(rows))["stocks_clean_initial_df"] == expected
        assert not [file for file in rows.inputFiles() if "/stocks_clean_initial_df/" in file]


def test_failed_silver_job_leaves_the_reports(spark, root, tmp_path):
    old = tmp_path / "gold" / "address"
    old.mkdir(parents=True)
    (old / "part-0.csv").write_text("Bedrooms,mean_price\n1,2.0\n")
    with pytest.raises(jobs.PipelineError):
        jobs.run_pipeline(spark, f"{root}/missing", str(tmp_path))
    assert [p.name for p in (tmp_path / "gold").iterdir()] == ["address"]
    assert (old / "part-0.csv").read_text() == "Bedrooms,mean_price\n1,2.0\n"


def test_weekly_movement(spark, tmp_path):
    exports = [
        # Sunday and Monday lie in different weeks; the lowest price of a week counts.
        ("a", 1, "2026-01-11", "200"), ("a", 1, "2026-01-11", "150,5"), ("a", 2, "2026-01-05", "POA"), ("a", 3, "2026-01-05", "90"),
        ("a", 1, "2026-01-12", "100"), ("a", 2, "2026-01-12", "80"), ("a", 4, "2026-01-12", None),
        # No export in the week from 19 January, so nothing counts as gone afterwards.
        ("a", 3, "2026-01-26", "95"), ("a", 2, "2026-01-26", "NaN"),
        ("b", 1, "2026-01-12", "x"),
    ]
    feed = spark.createDataFrame(exports, "agency string, listing_id long, day string, price string")
    feed = feed.select("*", F.to_timestamp("day").alias("exported_at"), *(F.lit(1).alias(c) for c in ("longitude", "latitude", "Rooms", "Bedrooms")))
    feed.union(feed).write.parquet(f"{tmp_path}/listing_feed.parquet")
    report = market.weekly_market_report(spark, str(tmp_path)).orderBy("agency", "week")
    assert _rows(report) == [
        ("a", dt.date(2026, 1, 5), 3, 3, 0, 0, 0, 120.25),
        ("a", dt.date(2026, 1, 12), 3, 1, 1, 1, 0, 90.0),
        ("a", dt.date(2026, 1, 26), 2, 0, 0, 0, 1, 95.0),
        ("b", dt.date(2026, 1, 12), 1, 1, 0, 0, 0, None),
    ]


def test_price_bands_and_repairs(spark, root):
    bands = gold.price_band_means(spark, root).select("band", "listings", "mean_price", "mean_rooms")
    assert sorted(_rows(bands)) == [(0, 2, 100.0, 2.0), (4, 1, 300.0, 2.0), (9, 1, 500.0, 4.0), (14, 1, 700.0, 4.0)]
    audit = silver.price_repair_audit(spark, root).orderBy("agency")
    assert _rows(audit, "agency", "rows", "text_present", "parsed", "failed", "text_distinct", "mean_price") == [
        ("agency_a", 3, 3, 3, 0, 2, LOW), ("agency_b", 3, 3, 2, 1, 3, 600.0)
    ]


def test_rows_outside_the_grid(spark, root):
    misses = gold.grid_misses(spark, root).select("source", "rows", "placed", "no_position", "outside")
    # The southernmost area lies on the grid's lowest edge, which belongs to no cell.
    assert sorted(_rows(misses)) == [("areas", 3, 2, 0, 1), ("listings", 5, 4, 1, 0)]
    # The listings' own grid has latitudes 35 to 39 and longitudes -122 to -118: intervals 3 and 10, and 18 and 25.
    cells = gold.grid_assign_listing_extent(spark, root).groupBy("district_number").count()
    assert {tuple(r) for r in cells.collect()} == {(3 * 29 + 10 + 1, 3), (18 * 29 + 25 + 1, 1), (None, 1)}


def test_approximate_quartiles(spark, root):
    rows = {r["column"]: r for r in silver.box_summary_approx(spark, root).collect()}
    assert set(rows) == {"price", "Rooms"}
    assert 100 <= rows["price"].q1 <= rows["price"].median <= rows["price"].q3 <= 700 and rows["price"].median == 300
