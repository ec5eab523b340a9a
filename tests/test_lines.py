from realtyflow.operators.lines import line_audit
from realtyflow.plans.landing import landing_to_silver

# Made-up landing file lines for the test, with a repeated header, an empty
# line, quoted delimiters, a short and a long line, and a copied row.
LINES = [
    ("landing/stocks/agency_a/f 1&x.csv", 1, "longitude;latitude;Rooms;Bedrooms;price"),
    ("landing/stocks/agency_a/f 1&x.csv", 2, '-121.1;34.4;2;1;"10,5"'),
    ("landing/stocks/agency_a/f 1&x.csv", 3, '-121.1;34.4;2;1;"open; plan ""big"" 10,5"'),
    ("landing/stocks/agency_a/f 1&x.csv", 4, "longitude;latitude;Rooms;Bedrooms;price"),
    ("landing/stocks/agency_a/f 1&x.csv", 5, "-121.1;34.4;2;1"),
    ("landing/stocks/agency_a/f 1&x.csv", 6, "-121.1;34.4;2;1;5;6"),
    ("landing/stocks/agency_a/f 1&x.csv", 7, ""),
    ("landing/stocks/agency_a/f 1&x.csv", 7, ""),
    ("landing/areas/a.csv", 1, "a,b"),
    ("landing/areas/a.csv", 2, '1,"x,y"'),
    ("other/z.csv", 1, "q"),
]
SPECS = [
    ("stocks_agency_a", "stocks", "agency_a", "landing/stocks/agency_a", ";", ",", True),
    ("area_stats", "areas", None, "landing/areas", ",", ".", True),
]


def test_line_audit_counts(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    specs = spark.createDataFrame(
        SPECS, "feed string, kind string, agency string, folder string, delimiter string, decimal_mark string, "
        "has_header boolean",
    )
    got = {r["file_name"]: r.asDict() for r in line_audit(lines, specs).collect()}
    a = got["landing/stocks/agency_a/f 1&x.csv"]
    assert (a["feed"], a["lines"], a["headers"], a["empty"], a["data"], a["malformed"]) == (
        "stocks_agency_a", 7, 2, 1, 4, 2)
    b = got["landing/areas/a.csv"]
    assert (b["lines"], b["headers"], b["data"], b["malformed"]) == (2, 1, 1, 0)
    assert got["other/z.csv"]["feed"] is None


def test_lines_load_into_silver_tables(spark, tmp_path):
    # Made-up lines: a broken price, a missing value and lines of the wrong length.
    stock, area = "landing/stocks/agency_a/s.csv", "landing/areas/a.csv"
    header = "longitude,latitude,total_rooms,total_bedrooms,population,median_income,median_house_value,ocean_proximity"
    lines = [
        *((stock, i, x) for i, x in enumerate(["longitude;latitude;Rooms;Bedrooms;price", "-121.5;34.5;2;1;10,5",
          '-121.5;34.5;2;1;"say ""hi""; 3"', "-121.5;34.5;;1;20,5", "-121.5;34.5;2", "", "-121.5;34.5;2;1;10,5"], 1)),
        *((area, i, x) for i, x in enumerate([header, "-121,34,9,8,7,1.5,100,INLAND", "-121,34,NaN,8,7,1.5,300,INLAND",
          header, "-121,34,9,8,7,1.5,,INLAND", "1,2"], 1)),
        (stock, 2, "-121.5;34.5;2;1;10,5"),
        ("elsewhere/x.csv", 2, "a"),
    ]
    schema = "feed string, kind string, agency string, folder string, delimiter string, decimal_mark string, has_header boolean"
    specs = [*SPECS, ("coverage_b", "coverage", "agency_b", "landing/coverage/agency_b", ";", ".", True)]
    report = landing_to_silver(
        spark.createDataFrame(lines, "file_name string, line_no int, line string"), spark.createDataFrame(specs, schema), str(tmp_path)
    )
    assert {tuple(r) for r in report.collect()} == {
        ("stocks_agency_a", 5, 1, 2, 4, 41.5 / 3), ("area_stats", 4, 1, 1, 1, 200.0), ("coverage_b", 0, 0, 0, 0, None)}
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select("file_name", "line_no", "line")
    assert {tuple(r) for r in quarantined.collect()} == {(stock, 5, "-121.5;34.5;2"), (area, 6, "1,2")}
    assert spark.read.parquet(f"{tmp_path}/silver_listings").filter("price is null").count() == 1
