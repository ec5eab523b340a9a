import math
import random

import pytest

from realtyflow.operators.valuation import value_listings

LISTING = "agency string, listing_id long, longitude double, latitude double, Rooms int, Bedrooms int, price double"
AREA = "longitude double, latitude double, median_house_value double, median_income double"


def town(count):
    """Made-up homes whose price follows their size and the house value around them."""
    draw = random.Random(1)
    areas = [(x / 4, y / 4, 1e5 * (1 + x + 3 * y), 3.0) for x in range(8) for y in range(8)]
    homes = []
    for i in range(count):
        x, y, value, _ = draw.choice(areas)
        rooms = draw.randint(1, 9)
        homes.append(("a", i, x + 0.01, y + 0.01, rooms, rooms // 2, value * rooms**0.6 * math.exp(draw.gauss(0, 0.1))))
    return homes, areas


def test_own_price_never_enters(spark):
    homes, areas = town(600)
    values = []
    for price in (homes[7][-1], 1e9):
        homes[7] = (*homes[7][:-1], price)
        rows = value_listings(spark.createDataFrame(homes, LISTING), spark.createDataFrame(areas, AREA), ["agency", "listing_id"])
        values.append({r.listing_id: r.valuation for r in rows.collect()})
    assert values[1][7] == pytest.approx(values[0][7], rel=1e-9)
    assert any(values[1][i] != pytest.approx(v, rel=1e-9) for i, v in values[0].items())
    errors = [abs(math.log(v / homes[i][-1])) for i, v in values[0].items() if i != 7]
    assert len(errors) == 599 and sum(errors) / len(errors) < 0.3


def test_one_home_gets_the_local_house_value(spark):
    homes, areas = town(1)
    rows = value_listings(spark.createDataFrame(homes, LISTING), spark.createDataFrame(areas[:1], AREA), ["agency", "listing_id"])
    assert rows.first().valuation == pytest.approx(areas[0][2], rel=1e-3)
