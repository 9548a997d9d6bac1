"""Weekly forecasts: their weeks, their actual units, and errors against a plain average."""

from __future__ import annotations

import datetime as dt

import pytest

from salesdesk import schemas
from salesdesk.plans.planning import weekly_forecast, weekly_units_forecast
from tests.oracle import duck, norm

# Per pair and test week: actual units, and mean weekly units before the test.
PLAIN_SQL = """
WITH d AS (SELECT *, CAST(date_trunc('week', timezone('UTC', sold_at)) AS DATE) AS week FROM deals),
b AS (SELECT min(week) AS first, max(week) AS open FROM d),
p AS (SELECT DISTINCT country, product_sold FROM d, b WHERE week < open AND country IS NOT NULL AND product_sold IS NOT NULL),
w AS (SELECT CAST(unnest([open - 28, open - 21, open - 14, open - 7]) AS DATE) AS week FROM b)
SELECT p.country, p.product_sold, w.week,
  coalesce((SELECT sum(quantity) FROM d WHERE d.country = p.country AND d.product_sold = p.product_sold AND d.week = w.week), 0),
  coalesce((SELECT sum(quantity) FROM d, b WHERE d.country = p.country AND d.product_sold = p.product_sold AND d.week < open - 28), 0)
    / (SELECT (open - 28 - first) / 7 FROM b)
FROM p, w
"""


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_forecast_is_about_as_good_as_the_average(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = weekly_units_forecast(spark, folder).collect()
    tested = {tuple(r[:3]): r for r in rows if r.actual_units is not None}
    plain = {tuple(r[:3]): r for r in duck(folder, PLAIN_SQL)}
    assert {k: r.actual_units for k, r in tested.items()} == {k: norm(r[3]) for k, r in plain.items()}
    error = sum(abs(r.forecast_units - r.actual_units) for r in tested.values())
    assert error <= 1.1 * sum(abs(float(r[4]) - float(r[3])) for r in plain.values())
    assert len(rows) == 2 * len(tested)


def test_forecast_of_a_steady_and_of_a_new_product(spark):
    # Made-up deals: pens sell 7 a week for 12 weeks; pads only in the last complete week.
    start = dt.datetime(2024, 1, 1, 9)
    pens = [(1, "A", "Belgium", "Pen", 7, start + dt.timedelta(weeks=k)) for k in range(13)]
    pads = [(1, "A", "Belgium", "Pad", 12, start + dt.timedelta(weeks=11)), (1, "A", "Belgium", "Ink", 1, start + dt.timedelta(weeks=12))]
    rows = weekly_forecast(spark.createDataFrame(pens + pads, schemas.DEALS)).collect()
    found = {(r.product_sold, r.week_start): (r.actual_units, r.forecast_units) for r in rows}
    weeks = [start.date() + dt.timedelta(weeks=k) for k in range(8, 16)]
    assert [found["Pen", w] for w in weeks] == [(7, 7.0)] * 4 + [(None, 7.0)] * 4
    assert [found["Pad", w] for w in weeks] == [(0, 0.0)] * 3 + [(12, 0.0)] + [(None, 0.0)] * 4
    assert len(found) == 16


def test_forecast_without_earlier_weeks_or_deals(spark):
    day = dt.datetime(2024, 1, 1, 9)
    rows = [(1, "A", "Belgium", "Pen", None, day), (1, "A", "Belgium", "Pen", 3, day + dt.timedelta(weeks=1))]
    deals = spark.createDataFrame(rows, schemas.DEALS)
    assert {(r.actual_units, r.forecast_units) for r in weekly_forecast(deals).collect()} == {(0, 0.0), (None, 0.0)}
    assert weekly_forecast(deals.limit(0)).collect() == []
