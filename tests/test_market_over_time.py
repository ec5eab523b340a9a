import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from realtyflow.operators.adaptive_cells import adaptive_cells
from realtyflow.operators.cell_market import price_summaries, quantiles_of
from realtyflow.operators.export_breaks import export_breaks
from realtyflow.operators.history import listing_periods, time_on_market
from realtyflow.operators.linkage import same_homes
from realtyflow.operators.price_index import repeat_price_index
from realtyflow.streaming.stock_stream import listing_states

MONDAY = dt.datetime(2026, 1, 5)
EXPORT = "agency string, listing_id long, exported_at timestamp, longitude double, latitude double, Rooms int, Bedrooms int, price string"


def week(n):
    return MONDAY + dt.timedelta(days=7 * n)


def test_homes_still_on_sale_are_not_gone(spark):
    # Stays of 1, 2 and 2 weeks that ended, and two of 2 weeks that go on.
    stays = [(1, [0]), (2, [0, 1]), (3, [1, 2]), (4, [4, 5]), (5, [4, 5])]
    exports = spark.createDataFrame([("a", i, week(w)) for i, weeks in stays for w in weeks], "agency string, listing_id long, exported_at timestamp")
    rows = time_on_market(exports).orderBy("weeks").collect()
    assert [tuple(r) for r in rows] == [("a", 1, 5, 1, 0, 0.8), ("a", 2, 4, 2, 2, pytest.approx(0.4))]


def test_a_state_that_returns_starts_a_new_period(spark):
    rows = [("a", 1, week(i), 1.0, None, 3, 1, p) for i, p in enumerate(["9", "9", "8", "9"])] + [("a", 1, week(0), 1.0, None, 3, 1, "9")]
    found = listing_periods(listing_states(spark.createDataFrame(rows, EXPORT))).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.exports, r.price) for r in found] == [
        (week(0), week(2), 2, 9.0), (week(2), week(3), 1, 8.0), (week(3), None, 1, 9.0),
    ]


def test_index_follows_the_trend_though_the_mix_changes(spark):
    draw, rows = random.Random(1), []
    for home in range(200):
        # Later homes are dearer, which must not show; all prices fall by 2 % a week.
        first = draw.randint(0, 8)
        for w in sorted({first, first + 1, first + draw.randint(2, 4)}):
            rows.append(("a", home, week(w), 1e5 * (1 + first) * 0.98**w))
    rows += [("b", 1, week(20), 5.0), ("b", 1, week(21), 10.0), ("b", 2, week(3), math.nan), ("b", 3, week(3), 0.0)]
    table = spark.createDataFrame(rows, "agency string, listing_id long, exported_at timestamp, price double")
    found = {r.week: (r.changes, r.price_index) for r in repeat_price_index(table).collect()}
    for w in range(13):
        assert found[week(w).date()][1] == pytest.approx(100 * 0.98**w)
    assert found[week(20).date()] == (0, None) and found[week(21).date()] == (1, None)
    assert repeat_price_index(table.limit(0)).count() == 0


def test_gaps_and_jumps_raise_alarms(spark):
    supply = {"steady": [100, 104, 97, 101, 99, 103], "gap": [100, 100, None, 100, 100], "jump": [100, 100, 170, 170, 170]}
    rows = [(a, week(i).date(), n) for a, counts in supply.items() for i, n in enumerate(counts) if n]
    found = export_breaks(spark.createDataFrame(rows, "agency string, week date, on_sale long")).orderBy("agency", "week").collect()
    alarms = {a: [(r.on_sale, r.level, r.alarm) for r in found if r.agency == a] for a in supply}
    assert all(alarm is None for _, _, alarm in alarms["steady"]) and alarms["steady"][0][1] is None
    assert alarms["gap"] == [(100, None, None), (100, 100.0, None), (0, 100.0, "down"), (100, None, None), (100, 100.0, None)]
    assert alarms["jump"] == [(100, None, None), (100, 100.0, None), (170, 100.0, "up"), (170, None, None), (170, 170.0, None)]


def test_only_matches_are_the_same_home(spark):
    near, far = 0.0005, 0.002  # some 40 and 170 metres
    a = [(1, 10.0, 50.0, 3, 2, 100.0), (2, 11.0, 50.0, 3, 2, 100.0), (3, 12.0, 50.0, 3, 2, 100.0), (4, 13.0, 50.0, 3, 2, 100.0)]
    b = [(11, 10.0 + near, 50.0, 3, 2, 95.0), (12, 11.0, 50.0, 3, 2, 94.9), (13, 12.0, 50.0, 3, 2, 100.0), (14, 12.0, 50.0, 3, 2, 100.0)]
    b += [(15, 13.0 + far, 50.0, 3, 2, 100.0), (16, 10.0, 50.0, 4, 2, 100.0)]
    schema = "listing_id long, longitude double, latitude double, Rooms int, Bedrooms int, price double"
    rows = same_homes(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)).collect()
    assert [(r.listing_a, r.listing_b, round(r.distance_m), r.price_a, r.price_b) for r in rows] == [(1, 11, 36, 100.0, 95.0)]


def test_quantiles_come_from_summaries_within_their_error(spark):
    draw = random.Random(2)
    rows = [(draw.randint(1, 3), week(draw.randint(0, 11)).date(), round(draw.lognormvariate(11, 1), 2)) for _ in range(20000)]
    table = spark.createDataFrame(rows, "district_number int, week date, price double")
    found = quantiles_of(price_summaries(table)).collect()
    assert len(found) == 3 * 3 + 3 + 3 + 1
    for r in found:
        own = [p for c, w, p in rows if r.district_number in (None, c) and r.month in (None, w.replace(day=1))]
        assert r.prices == len(own)
        for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert value in own
            assert sum(p < value for p in own) <= (q + 0.01) * len(own) and sum(p <= value for p in own) >= (q - 0.01) * len(own)


def test_crowded_cells_are_split(spark):
    draw = random.Random(3)
    points = [(0.3, 0.3)] * 50 + [(draw.uniform(0, 4) ** 2 / 4, draw.random() * 4) for _ in range(300)] + [(0.0, 1.0), (5.0, 1.0), (4.0, 4.0)]

    def split(level, low, high, inside):
        """Cells by the plain rule, one after another."""
        if len(inside) <= 20 or len(set(inside)) == 1:
            return [(level, low[0], high[0], low[1], high[1], len(inside))] if inside else []
        middle = [(low[i] + high[i]) / 2 for i in (0, 1)]
        cells = []
        for right in (False, True):
            for upper in (False, True):
                part = [p for p in inside if (p[0] > middle[0]) == right and (p[1] > middle[1]) == upper]
                ends = [(middle[i], high[i]) if up else (low[i], middle[i]) for i, up in enumerate((right, upper))]
                cells += split(level + 1, [e[0] for e in ends], [e[1] for e in ends], part)
        return cells

    expected = split(0, [0.0, 0.0], [4.0, 4.0], [p for p in points if 0 < p[0] <= 4 and 0 < p[1] <= 4])
    table = spark.createDataFrame([(*p, 7.0) for p in points], "longitude double, latitude double, price double")
    extent = {"lon_lo": 0.0, "lon_hi": 4.0, "lat_lo": 0.0, "lat_hi": 4.0}
    rows = adaptive_cells(table, extent, most=20).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(expected) and {r.mean_price for r in rows} == {7.0}
    assert adaptive_cells(table.filter(F.lit(False)), extent).count() == 0
