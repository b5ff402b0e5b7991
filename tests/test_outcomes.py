"""Forecast bands, simulated trades and features at prints, against plain loops over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from barsmith.operators import outcomes
from barsmith.plans import outcomes as jobs
from barsmith.schema import BARS, MODEL_FEATURES
from barsmith.sources.tables import load

START, FIVE = dt.datetime(2024, 3, 7, 14, 30), dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def series():
    """Closes by time of two symbols, with a night and some missing bars in between."""
    rng = random.Random(4)
    times = [START + k * FIVE for k in [*range(70), *range(250, 300)] if k % 17]
    return {s: {t: 100 + rng.gauss(0, 1) for t in times} for s in ("A", "B")}


@pytest.fixture(scope="module")
def bars(spark, series):
    return spark.createDataFrame(
        [(s, t, 1.0, 1.0, 1.0, c, 1.0, None, None) for s, closes in series.items() for t, c in closes.items()], BARS)


@pytest.fixture(scope="module")
def made(series):
    """Predictions by run, symbol, origin and step; one origin is no stored bar."""
    rng = random.Random(8)
    origins = {s: [*closes][::2] + [START - FIVE] for s, closes in series.items()}
    return {(r, s, o, k): 100 + rng.gauss(0, 1) for r in (1, 2) for s in "AB" for o in origins[s] for k in (1, 12)}


@pytest.fixture(scope="module")
def log(spark, made):
    rows = [(i, r, "m", s, o, k, p, START) for i, ((r, s, o, k), p) in enumerate(made.items())]
    stale = [(-1, r, "m", s, o, k, 0.0, START - FIVE) for _, r, _, s, o, k, _, _ in rows[:50]]
    empty = [(9999, 3, "m", "A", START + FIVE, 12, None, START)]
    return spark.createDataFrame(rows + stale + empty, "forecast_id long, run_id long, model string, symbol string, "
                                 "origin timestamp_ntz, step int, prediction double, made_at timestamp_ntz")


def later(closes, origin, step):
    times = sorted(closes)
    place = times.index(origin) + step if origin in closes else len(times)
    return (times[place], closes[times[place]]) if place < len(times) else (None, None)


@pytest.mark.parametrize("level", [50, 90])
def test_bands_use_errors_known_by_then(log, bars, made, series, level):
    rows = {(r.run_id, r.symbol, r.origin, r.step): r for r in outcomes.forecast_intervals(log, bars, level).collect()}
    assert rows.keys() == made.keys()
    then = {key: later(series[key[1]], key[2], key[3]) for key in made}
    for key, r in rows.items():
        past = sorted(abs(then[k][1] - made[k]) for k in made
                      if (k[0], k[1], k[3]) == (key[0], key[1], key[3]) and then[k][0] and then[k][0] <= key[2])
        place = math.ceil(level * (len(past) + 1) / 100)
        half = past[place - 1] if place <= len(past) else None
        actual = then[key][1]
        inside = None if half is None or actual is None else abs(actual - made[key]) <= half
        assert (r.n_past, r.half_width, r.actual, r.inside) == (len(past), half, actual, inside)
        assert (r.lower, r.upper) == ((None, None) if half is None else (made[key] - half, made[key] + half))


def test_trades_never_overlap_and_compound(log, bars, made, series):
    want = []
    for run in (1, 2):
        for symbol, closes in series.items():
            free, capital = START, 1.0
            for origin in sorted(closes):
                exit_at, price = later(closes, origin, 12)
                if exit_at is None or (run, symbol, origin, 12) not in made:
                    continue
                expected = made[run, symbol, origin, 12] / closes[origin] - 1
                if abs(expected) > 0.002 and origin >= free:
                    side = 1 if expected > 0 else -1
                    capital *= 1 + side * (price / closes[origin] - 1) - 0.002
                    free = exit_at
                    want.append((run, symbol, origin, exit_at, side, pytest.approx(capital, rel=1e-12)))
    rows = outcomes.simulate_trades(log, bars, 0.002).orderBy("run_id", "symbol", "origin").collect()
    assert len(want) > 8
    assert [(r.run_id, r.symbol, r.origin, r.exit_at, r.direction, r.capital) for r in rows] == want


def test_prints_take_the_newest_complete_bar(spark, bars, series):
    rng = random.Random(3)
    times = [START + dt.timedelta(seconds=rng.randrange(-3000, 100_000)) for _ in range(300)]
    times += [START + 2 * FIVE, START + 2 * FIVE - dt.timedelta(seconds=1), START + dt.timedelta(days=40), None]
    prints = [(i, s, t) for i, (t, s) in enumerate((t, s) for t in times for s in ("A", "B", "other", None))]
    rows = outcomes.newest_complete_bar(spark.createDataFrame(prints, "id long, symbol string, ts timestamp_ntz"), bars).collect()
    assert len(rows) == len(prints)
    for r in rows:
        ended = [b for b in series.get(r.symbol, ()) if r.ts and b + FIVE <= r.ts]
        assert r.bar_timestamp == max(ended, default=None)


def test_copies_of_a_print_go_without_a_shuffle_of_their_own(spark, bars):
    prints = [(i % 100, "AB"[i % 2], START + dt.timedelta(seconds=77 * (i % 100)), float(i % 100)) for i in range(300)]
    prints = spark.createDataFrame(prints, "id long, symbol string, ts timestamp_ntz, price double")
    once = outcomes.newest_complete_bar(prints, bars, once="id")
    every = outcomes.newest_complete_bar(prints, bars)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (once, every)]
    assert shuffles[0] == shuffles[1]
    assert sorted(once.collect()) == sorted(every.distinct().collect()) and once.count() == 100


def test_empty_tables(log, bars):
    assert outcomes.forecast_intervals(log.limit(0), bars).isEmpty()
    assert outcomes.simulate_trades(log, bars.limit(0)).isEmpty()
    assert outcomes.forecast_intervals(log, bars.limit(0)).where("half_width is not null or actual is not null").isEmpty()


def test_whole_jobs_on_odd_tables(spark, odd, tmp_path):
    prints = jobs.features_at_trades(spark, odd)
    assert prints.columns[5:] == ["bar_timestamp", *MODEL_FEATURES]
    assert prints.count() == load(spark, odd, "trades").select("trade_id").distinct().count()
    bands = jobs.forecast_intervals(spark, odd, str(tmp_path))
    held = spark.read.parquet(f"{tmp_path}/forecast-intervals-*/held")
    assert held.agg({"n": "sum"}).first()[0] == bands.where("inside is not null").count()
    trades = jobs.simulate_forecast_trades(spark, odd, str(tmp_path))
    runs = spark.read.parquet(f"{tmp_path}/forecast-trades-*/runs")
    assert (runs.agg({"n_trades": "sum"}).first()[0] or 0) == trades.count()
