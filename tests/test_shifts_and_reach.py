"""Level shifts against all divisions, and estimated products against exact ones. Series are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickhaven import jobs
from clickhaven.operators import shifts
from clickhaven.sources.tables import read_raw_events
from tests.helpers import data_dir


def plain_runs(events, shortest):
    n = len(events)
    price = 2 * (np.mean(np.diff(events) ** 2) / 2) * np.log(n)
    found = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in itertools.pairwise(edges)):
                cost = sum(((events[a:b] - events[a:b].mean()) ** 2).sum() + price for a, b in itertools.pairwise(edges))
                found.append((round(cost, 6), k, edges[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(12))
def test_runs_are_the_cheapest_division(seed):
    rng = np.random.default_rng(seed)
    events = np.repeat(rng.integers(0, 30, 4), rng.integers(2, 6, 4))
    events = events + rng.integers(0, 1 + seed % 4, len(events))
    assert shifts.cheapest_runs(events, 3) == plain_runs(events, 3)


def test_constant_and_short_series_are_one_run():
    assert shifts.cheapest_runs(np.zeros(100, int)) == [0]
    assert shifts.cheapest_runs(np.full(100, 7)) == [0]
    assert shifts.cheapest_runs(np.arange(5)) == [0]


def test_shifts_cover_every_date_once(spark):
    rows = jobs.traffic_level_shifts(spark, data_dir("sf0.01")).orderBy("location", "start_date").collect()
    for _, own in itertools.groupby(rows, key=lambda r: r["location"]):
        own = list(own)
        assert str(own[0]["start_date"]) == "2023-10-01" and str(own[-1]["end_date"]) == "2025-03-31"
        assert all((b["start_date"] - a["end_date"]).days == 1 for a, b in itertools.pairwise(own))
        for r in own:
            days = (r["end_date"] - r["start_date"]).days + 1
            assert days >= 28 and r["level"] == pytest.approx(r["events"] / days)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_products_are_near_the_exact_number(spark, tables):
    found = jobs.product_reach_approx(spark, data_dir(tables)).collect()
    assert found[0].asDict().keys() == {"grain", "year", "month", "day", "hour", "location", "products"}
    rows = read_raw_events(spark, data_dir(tables)).where("product_id <> 0").withColumn("at", F.date_format(F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy M d H"))
    exact = {}
    for at, location, product in rows.select("at", "location", "product_id").collect():
        parts = [int(p) for p in at.split()]
        for k in range(1, 5):
            exact.setdefault((*parts[:k], *[None] * (4 - k), location), set()).add(product)
    assert {(r["year"], r["month"], r["day"], r["hour"], r["location"]) for r in found} == exact.keys() and len(found) == len(exact)
    for r in found:
        true = len(exact[r["year"], r["month"], r["day"], r["hour"], r["location"]])
        assert abs(r["products"] - true) <= max(1, 0.1 * true)
