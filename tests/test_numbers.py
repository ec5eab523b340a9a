import math

from pyspark.sql import functions as F

from realtyflow.functions.numbers import decimal_comma_number

CASES = [
    (" 7,5 ", 7.5),
    ("1,5e3", 1500.0),
    ("452600,37", 452600.37),
    ("0", 0.0),
    ("1.234,5", None),
    ("452.600,37", None),
    ("1 200,5", None),
    ("", None),
    (None, None),
    ("POA", None),
    ("n/a", None),
    ("Infinity", None),
    ('"open plan 19493,00', None),
]


def test_decimal_comma_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r["p"] for r in df.select(decimal_comma_number("t").alias("p")).collect()]
    assert got == [e for _, e in CASES]


def test_nan_text_is_nan(spark):
    df = spark.createDataFrame([("NaN",), (" NaN ",)], "t string")
    got = [r["p"] for r in df.select(decimal_comma_number("t").alias("p")).collect()]
    assert all(math.isnan(v) for v in got)


def test_float_rounds_the_double(spark):
    df = spark.createDataFrame([("452600,37",)], "t string")
    row = df.select(decimal_comma_number("t", "float").alias("p")).first()
    assert row["p"] == 452600.375
    assert dict(df.select(decimal_comma_number("t", "float").alias("p")).dtypes)["p"] == "float"


def test_bad_text_never_fails_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("x" * 5000,), ("1e999999",), ("--5",)], "t string")
    assert df.select(decimal_comma_number("t").alias("p")).filter(F.col("p").isNotNull()).count() <= 1
