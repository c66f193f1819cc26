"""When a region's daily traffic moved to another level for good.

A region's dates are divided into runs. A division costs the squared distances of all
days from the mean of their run, and a price for each run that grows with how much
traffic changes from one day to the next anyway. Dynamic programming from the last date
backwards finds the cheapest division. A region has one row for each date, however many
events it has, so its dates fit one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST = 28


def cheapest_runs(events: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First days of the runs in the cheapest division; of equal ones that with the fewest runs, then the earlier start.

    A series too short for a run is one run.
    """
    n = len(events)
    price = np.mean(np.diff(events) ** 2) * np.log(n) if n > 1 else 0.0
    total = np.concatenate([[0.0], np.cumsum(events, dtype=float)])
    squares = np.concatenate([[0.0], np.cumsum(events.astype(float) ** 2)])
    cost, runs, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for first in range(n - shortest, -1, -1):
        ends = np.arange(first + shortest, n + 1)
        apart = squares[ends] - squares[first] - (total[ends] - total[first]) ** 2 / (ends - first)
        whole = apart + price + cost[ends]
        # Sums of many days differ in their last digits; such costs count as equal.
        equal = np.flatnonzero(whole <= whole.min() + 1e-9 * (1 + squares[n]))
        best = equal[np.argmin(runs[ends[equal]])]
        cost[first], runs[first], after[first] = whole[best], runs[ends[best]] + 1, ends[best]
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def level_shifts(days: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """location, start_date, end_date, events and level (events a day) of each run, from one row for each location and date."""

    def runs(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("event_date", ignore_index=True)
        starts = cheapest_runs(own["events"].to_numpy(), shortest)
        lasts = np.array([*starts[1:], len(own)]) - 1
        events = np.add.reduceat(own["events"].to_numpy(), starts)
        return pd.DataFrame(
            {
                "location": own["location"].iloc[0],
                "start_date": own["event_date"].to_numpy()[starts],
                "end_date": own["event_date"].to_numpy()[lasts],
                "events": events,
                "level": events / (lasts - np.array(starts) + 1),
            }
        )

    return days.groupBy("location").applyInPandas(runs, "location string, start_date date, end_date date, events long, level double")
