from realtyflow.operators.outliers import sigma_filter, trim_outliers, trim_report


def values(spark, xs, dtype="double"):
    return spark.createDataFrame([(x,) for x in xs], f"x {dtype}")


def kept(df):
    return sorted(r["x"] for r in df.collect())


def test_bounds_are_strict(spark):
    assert kept(sigma_filter(values(spark, [-1.0, 0.0, 1.0]), "x", k=1.0)) == [0.0]


def test_sample_and_population_deviation(spark):
    df = values(spark, [-1.0, 0.0, 1.0])
    assert kept(sigma_filter(df, "x", k=1.1, ddof=1)) == [-1.0, 0.0, 1.0]
    assert kept(sigma_filter(df, "x", k=1.1, ddof=0)) == [0.0]


def test_constant_single_and_empty_keep_nothing(spark):
    assert kept(sigma_filter(values(spark, [5.0, 5.0, 5.0]), "x")) == []
    assert kept(sigma_filter(values(spark, [5.0]), "x")) == []
    assert kept(sigma_filter(values(spark, []), "x")) == []


def test_null_and_nan_are_dropped_and_ignored(spark):
    df = values(spark, [1.0, 2.0, 3.0, None, float("nan")])
    assert kept(sigma_filter(df, "x")) == [1.0, 2.0, 3.0]


def test_upper_side_keeps_low_values(spark):
    xs = [0] * 3 + [1] * 20 + [2] * 20 + [3] * 20 + [200]
    df = values(spark, xs, "int")
    out = kept(sigma_filter(df, "x", side="upper"))
    assert 0 in out and 200 not in out and len(out) == len(xs) - 1


def test_chain_uses_survivor_statistics(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    price = np.concatenate([rng.normal(100, 10, 300), [1000.0, 5000.0]])
    rooms = np.concatenate([rng.integers(1, 6, 300), [3, 3]]).astype(int)
    rooms[5] = 90
    pdf = pd.DataFrame({"price": price, "Rooms": rooms})
    step = pdf[(pdf.price > pdf.price.mean() - 3 * pdf.price.std()) & (pdf.price < pdf.price.mean() + 3 * pdf.price.std())]
    step = step[(step.Rooms > step.Rooms.mean() - 3 * step.Rooms.std()) & (step.Rooms < step.Rooms.mean() + 3 * step.Rooms.std())]
    df = spark.createDataFrame(pdf)
    out = trim_outliers(df, ["price", "Rooms"]).toPandas()
    assert len(out) == len(step)
    report = trim_report(df, ["price", "Rooms"]).orderBy("stage").collect()
    assert report[0]["rows_out"] == report[1]["rows_in"]
    assert report[1]["rows_out"] == len(step)
