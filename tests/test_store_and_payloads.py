"""Payload decoding, quarantine and the store merge on small hand-built inputs.

All payload bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from barsmith.schema import BARS, PAYLOADS
from barsmith.sources import payloads as pl
from barsmith.sources import store

T0 = dt.datetime(2024, 1, 2, 14, 30)
MS0 = 1704205800000  # 2024-01-02 14:30:00 UTC


def _payloads(spark, rows):
    return spark.createDataFrame([(a, s, T0, T0.date(), T0.date(), b) for a, s, b in rows], PAYLOADS)


def _poly(*bars):
    return json.dumps({"ticker": "X", "status": "OK", "results": [
        {"t": t, "o": c, "h": c, "l": c, "c": c, "v": 100, "vw": c, "n": 3} for t, c in bars]})


def _stored(spark, rows):
    return spark.createDataFrame([(s, t, c, c, c, c, 1.0, None, None) for s, t, c in rows], BARS)


def test_decode_and_quarantine_reasons(spark):
    p = _payloads(spark, [
        (1, " abc ", _poly((MS0, 10.0), (MS0 + 300000, 11.0))),
        (2, "ABC", "{}"),
        (3, "ABC", '{"status":"ERROR","error":"upstream timeout"}'),
        (4, "ABC", '{"results": [{"t": 1'),
        (5, "ABC", '{"status":"OK","results":[]}'),
    ])
    d = pl.decode(p, "polygon").orderBy("arrival", "position").collect()
    assert [(r.arrival, r.position, r.symbol, r.close) for r in d] == [(1, 0, "ABC", 10.0), (1, 1, "ABC", 11.0)]
    assert d[0].timestamp == T0 and d[0].transactions == 3 and d[0].volume == 100.0
    q = {r.arrival: r.reason for r in pl.quarantine(p, "polygon").collect()}
    assert q == {2: "no_bars", 3: "error_status", 4: "invalid_json", 5: "no_bars"}


def test_schwab_candles_have_no_vwap(spark):
    body = json.dumps({"candles": [{"open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 7,
                                    "datetime": MS0}], "symbol": "ABC", "empty": False})
    d = pl.decode(_payloads(spark, [(9, "abc", body)]), "schwab").collect()
    assert len(d) == 1 and d[0].vwap is None and d[0].transactions is None and d[0].open == 1.0


def test_stored_row_wins_and_first_copy_wins(spark):
    stored = _stored(spark, [("ABC", T0, 10.0)])
    p = _payloads(spark, [
        (1, "abc", _poly((MS0, 11.0), (MS0 + 300000, 12.0), (MS0 + 300000, 99.0))),
        (2, "ABC", _poly((MS0 + 300000, 13.0), (MS0 + 600000, 14.0))),
    ])
    merged = store.upsert(stored, pl.decode(p, "polygon"))
    got = {(r.timestamp, r.close) for r in merged.collect()}
    assert got == {(T0, 10.0), (T0 + dt.timedelta(minutes=5), 12.0), (T0 + dt.timedelta(minutes=10), 14.0)}
    again = store.upsert(merged, pl.decode(p, "polygon"))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    conflicts = store.conflicts(stored, pl.decode(p, "polygon")).collect()
    assert [(r.arrival, r.stored_close, r.landed_close) for r in conflicts] == [(1, 10.0, 11.0)]


def test_coverage_counts(spark):
    stored = _stored(spark, [("ABC", T0 + dt.timedelta(minutes=10), 10.0)])
    p = _payloads(spark, [(1, "ABC", _poly((MS0, 1.0), (MS0 + 600000, 2.0))), (2, "ABC", "{}")])
    cov = {r.arrival: (r.n_bars, r.n_new, r.n_repeat, r.n_late) for r in
           store.coverage(stored, p, p.limit(0), pl.decode(p, "polygon")).collect()}
    assert cov == {1: (2, 1, 1, 1), 2: (0, 0, 0, 0)}


def test_store_round_trip_and_skip(spark, tmp_path):
    bars = _stored(spark, [("ABC", T0, 1.0), ("XYZ.W", T0, 2.0)])
    target = str(tmp_path / "store")
    store.write_store(bars, target)
    store.write_store(_stored(spark, [("NEW", T0, 3.0)]), target)
    back = store.read_store(spark, target)
    assert back.schema == BARS
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0
