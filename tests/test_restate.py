"""Corrections of stored bars; the bars are made up for the first test."""

from __future__ import annotations

import datetime as dt

import pytest
from barsmith.plans import  restate
from barsmith.schema import BARS
from barsmith.sources import store

NOON = dt.datetime(2024, 3, 7, 12)
LANDED = ("symbol string, timestamp timestamp_ntz, arrival long, position int, open double, high double, low double, "
          "close double, volume double, vwap double, transactions long")


def test_the_last_complete_copy_counts(spark):
    held = spark.createDataFrame([
        (" aa", NOON, 1.0, 1.0, 1.0, 1.0, 5.0, 1.5, 7), ("B", NOON, 1.0, 1.0, 1.0, 1.0, None, 1.5, 7),
        ("C", NOON, 1.0, 1.0, 1.0, 1.0, 5.0, None, None), (None, NOON, 1.0, 1.0, 1.0, 1.0, 5.0, None, None)], BARS)
    landed = spark.createDataFrame([
        ("AA", NOON, 3, 0, 1.0, 1.0, 1.0, 2.0, 5.0, None, 9), ("AA", NOON, 2, 5, 1.0, 1.0, 1.0, 3.0, 5.0, 4.0, 4),
        ("AA", NOON, 4, 0, 1.0, 1.0, None, 8.0, 5.0, 4.0, 4), ("B", NOON, 1, 1, 1.0, 1.0, 1.0, 1.0, 5.0, None, None),
        ("C", NOON, 1, 1, 9.0, 1.0, 1.0, 1.0, 5.0, None, None), ("C", NOON, 1, 2, 1.0, 1.0, 1.0, 1.0, 5.0, 1.0, 1),
        ("D", NOON, 1, 1, 1.0, 1.0, 1.0, 1.0, 5.0, None, None)], LANDED)
    changes = store.restatements(held, landed)
    assert sorted((r.symbol, r.arrival, r.held_close, r.new_close, r.held_volume, r.new_volume) for r in changes.collect()) == [
        (" aa", 3, 1.0, 2.0, 5.0, 5.0), ("B", 1, 1.0, 1.0, None, 5.0)]
    after = store.restate(held, changes)
    rows = {r.symbol: (r.close, r.volume, r.vwap, r.transactions) for r in after.collect()}
    assert rows == {" aa": (2.0, 5.0, 1.5, 9), "B": (1.0, 5.0, 1.5, 7), "C": (1.0, 5.0, None, None), None: (1.0, 5.0, None, None)}
    assert store.restatements(after, landed).isEmpty()
