"""Gaps inside the stored sessions, on bars made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from barsmith.operators.refresh import missing_sessions
from barsmith.schema import BARS, SYMBOLS

NEW_YORK, FIVE = ZoneInfo("America/New_York"), dt.timedelta(minutes=5)


def sessions(days):
    for day in days:
        for k in range(78):
            local = dt.datetime.combine(day, dt.time(9, 30), NEW_YORK) + k * FIVE
            yield local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def table(spark, times):
    return spark.createDataFrame([(s, t, 1.0, 1.0, 1.0, 1.0, 1.0, None, None) for s, ts in times.items() for t in ts], BARS)


def slow_gaps(times, expected):
    gaps = []
    for symbol, held in times.items():
        missing = [t for t in expected if min(held) <= t <= max(held) and t not in held]
        for t in missing:
            if gaps and gaps[-1][0] == symbol and gaps[-1][2] == t:
                gaps[-1][2:] = [t + FIVE, gaps[-1][3] + 1]
            else:
                gaps.append([symbol, t, t + FIVE, 1])
    return sorted(map(tuple, gaps))


def test_gaps_match_a_walk_over_all_sessions(spark):
    # Over a weekend and the start of daylight saving; Wednesday is a holiday.
    days = [dt.date(2024, 3, d) for d in (7, 8, 11, 12, 14)]
    expected, rng = list(sessions(days)), random.Random(2)
    times = {"A": {t for t in expected if rng.random() < 0.8} | {expected[0], expected[-1]},
             "B": set(expected[:60]) | set(expected[240:300]),
             "C": {expected[5] + dt.timedelta(minutes=1), expected[9]},
             "D": {dt.datetime(2024, 3, 9, 15), dt.datetime(2024, 3, 10, 15)}}
    symbols = spark.createDataFrame([(s, "polygon", None, "America/New_York", 5, days[0], True) for s in "AB"], SYMBOLS)
    rows = missing_sessions(table(spark, times), symbols).collect()
    assert sorted((r.symbol, r.gap_start, r.gap_end, r.n_missing) for r in rows) == slow_gaps(times, expected)
    assert {r.symbol: r.vendor for r in rows} == {"A": "polygon", "B": "polygon", "C": None}
    # With all missing bars stored, none are left.
    for r in rows:
        times[r.symbol] |= {r.gap_start + k * FIVE for k in range(r.n_missing)}
    assert missing_sessions(table(spark, times), symbols).isEmpty()
    assert missing_sessions(table(spark, {}), symbols).isEmpty()
