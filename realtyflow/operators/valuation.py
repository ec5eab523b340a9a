"""Valuation of homes by a regression that never sees a home's own price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.sources.tables import stored

#: Groups of listings; each is valued by a model of the others.
FOLDS = 5

#: Passes of the fit, each weighing a listing less the farther it is from the pass before.
PASSES = 6

#: Sides of the cells, in degrees, over which area statistics are averaged, and the
#: number of areas that the next larger cell counts for.
CELLS, PRIOR_AREAS = (1.0, 0.25), 5

#: Rooms beyond this number count no more.
MOST_ROOMS = 20

_FEATURES = ["one", "house_value", "income", "rooms", "bedrooms", "more_rooms", "more_bedrooms", "remote"]


def _cell(size: float) -> list[Column]:
    return [F.floor(F.col(c) / size).alias(f"{c}_cell") for c in ("longitude", "latitude")]


def with_surroundings(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the local logarithms of house value and income, and ``remote``, 1 where no area is near.

    They are means over the areas of a small cell, drawn towards the larger cell
    around it and that towards all areas, the more so the fewer areas there are.
    """
    logs = {"house_value": F.log1p(F.greatest("median_house_value", F.lit(0.0))), "income": F.log1p(F.greatest("median_income", F.lit(0.0)))}
    means = areas.agg(*(F.avg(c).alias(n) for n, c in logs.items())).first()
    found = listings.withColumns({n: F.lit(means[n] or 0.0) for n in logs})
    for size in CELLS:
        cells = areas.groupBy(*_cell(size)).agg(F.count(F.lit(1)).alias("areas"), *(F.sum(c).alias(f"{n}_sum") for n, c in logs.items()))
        keys = ["longitude_cell", "latitude_cell"]
        areas_here = F.coalesce("areas", F.lit(0))
        local = {n: (F.coalesce(f"{n}_sum", F.lit(0.0)) + PRIOR_AREAS * F.col(n)) / (areas_here + PRIOR_AREAS) for n in logs}
        found = found.select("*", *_cell(size)).join(cells, keys, "left").withColumns(local)
        found = found.withColumn("remote", (areas_here == 0).cast("double")).drop(*keys, "areas", *(f"{n}_sum" for n in logs))
    return found


def value_listings(listings: DataFrame, areas: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``price`` and ``valuation`` for every listing.

    ``listings`` has the ``keys`` that name it, a position, ``Rooms``,
    ``Bedrooms`` and a ``price`` above 0, none of them null or NaN; ``areas``
    has complete area statistics.  The valuation is learned from the prices of
    the other groups of listings, from size and from the areas around.  With
    nothing to learn from, it is the local house value.

    The logarithm of the price is fitted by least absolute deviations, so that
    outliers hardly matter.  Every pass sums the normal equations of all groups at
    once; they have a few dozen numbers each, whatever the data.
    """
    rooms, bedrooms = (F.greatest(F.least(c, F.lit(MOST_ROOMS)), F.lit(0)).cast("double") for c in ("Rooms", "Bedrooms"))
    features = {
        "one": F.lit(1.0), "rooms": F.log1p(rooms), "bedrooms": F.log1p(bedrooms), "more_rooms": rooms / 10, "more_bedrooms": bedrooms / 10,
    }
    rows = with_surroundings(listings, areas).withColumns(features)
    rows = stored(
        rows.select(
            *keys, "price", F.least(F.log("price"), F.lit(100.0)).alias("y"),
            F.pmod(F.xxhash64(*keys), F.lit(FOLDS)).cast("int").alias("fold"), *_FEATURES,
        ),
        "valued-listings",
    )
    weights = np.zeros((FOLDS, len(_FEATURES)))
    weights[:, _FEATURES.index("house_value")] = 1
    for _ in range(PASSES):
        weights = weights + _steps(rows, weights)
    value = F.exp(F.greatest(F.least(_estimate(weights, F.col("fold")), F.lit(100.0)), F.lit(-100.0)))
    return rows.select(*keys, "price", value.alias("valuation"))


def _estimate(weights: np.ndarray, fold: Column) -> Column:
    """Logarithm of the price by the model that leaves out ``fold``."""
    model = F.get(F.array(*(F.array(*map(F.lit, w)) for w in weights.tolist())), fold)
    return sum((F.get(model, F.lit(i)) * F.col(name) for i, name in enumerate(_FEATURES)), F.lit(0.0))


def _steps(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Change of each model's weights in one pass."""
    size = len(_FEATURES)
    models = rows.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).filter("model <> fold")
    models = models.withColumn("miss", F.col("y") - _estimate(weights, F.col("model")))
    models = models.withColumn("w", 1 / F.greatest(F.abs("miss"), F.lit(0.1)))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = models.groupBy("model").agg(
        *(F.sum(F.col("w") * F.col(_FEATURES[i]) * F.col(_FEATURES[j])).alias(f"s{i}_{j}") for i, j in pairs),
        *(F.sum(F.col("w") * F.col(_FEATURES[i]) * F.col("miss")).alias(f"m{i}") for i in range(size)),
    )
    steps = np.zeros_like(weights)
    for row in sums.collect():  # one for each fold
        square = np.zeros((size, size))
        for i, j in pairs:
            square[i, j] = square[j, i] = row[f"s{i}_{j}"]
        square += np.eye(size) * 1e-6 * max(1.0, square[0, 0])
        steps[row["model"]] = np.linalg.solve(square, [row[f"m{i}"] for i in range(size)])
    return steps


def accuracy(valued: DataFrame) -> DataFrame:
    """One row: ``listings``, their mean ``error`` in the logarithm, that of the median price as everyone's value, and the ratio."""
    median = valued.agg(F.percentile_approx("price", 0.5)).first()[0] or 1.0
    miss = lambda value: F.avg(F.abs(F.log(value) - F.log("price")))
    errors = valued.agg(F.count(F.lit(1)).alias("listings"), miss(F.col("valuation")).alias("error"), miss(F.lit(median)).alias("median_error"))
    return errors.withColumn("ratio", F.try_divide("error", "median_error"))
