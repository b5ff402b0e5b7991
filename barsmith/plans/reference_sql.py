"""Reference SQL for the reports with an exact answer, in DuckDB's dialect.

Each constant states, over the stored tables registered as views under their
own names, what the same-named report in :mod:`barsmith.plans.reports`
returns with its default parameters. Tests run both and compare.
"""

from __future__ import annotations

AS_OF_REFRESH = "TIMESTAMP '2024-06-28 20:00:00'"


def _decode(vendor: str) -> str:
    if vendor == "polygon":
        table, lst, t = "polygon_payloads", "results", "t"
        fields = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v",
                  "vwap": "vw", "transactions": "n"}
        jschema = ('[{"t":"BIGINT","o":"DOUBLE","h":"DOUBLE","l":"DOUBLE","c":"DOUBLE",'
                   '"v":"DOUBLE","vw":"DOUBLE","n":"BIGINT"}]')
    else:
        table, lst, t = "schwab_payloads", "candles", "datetime"
        fields = {"open": "open", "high": "high", "low": "low", "close": "close", "volume": "volume",
                  "vwap": None, "transactions": None}
        jschema = ('[{"datetime":"BIGINT","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE",'
                   '"close":"DOUBLE","volume":"DOUBLE"}]')
    cols = []
    for out, f in fields.items():
        typ = "BIGINT" if out == "transactions" else "DOUBLE"
        cols.append(f"CAST(r[pos + 1].{f} AS {typ}) AS {out}" if f else f"CAST(NULL AS {typ}) AS {out}")
    return f"""
    SELECT '{vendor}' AS vendor, arrival, CAST(pos AS INTEGER) AS position, symbol,
           r[pos + 1].{t} AS epoch_ms,
           make_timestamp(r[pos + 1].{t} * 1000) AS timestamp,
           {', '.join(cols)}
    FROM (SELECT arrival, symbol, r, unnest(range(len(r))) AS pos
          FROM (SELECT arrival, upper(trim(symbol)) AS symbol,
                       from_json(json_extract(body, '$.{lst}'), '{jschema}') AS r
                FROM {table}
                WHERE json_valid(body) AND json_type(body) = 'OBJECT')
          WHERE r IS NOT NULL)"""


DECODED_POLYGON = _decode("polygon")
DECODED_SCHWAB = _decode("schwab")
DECODED_BOTH = f"({DECODED_POLYGON} UNION ALL {DECODED_SCHWAB})"
BAR_COLS = "symbol, timestamp, open, high, low, close, volume, vwap, transactions"

DECODE_POLYGON_PAYLOADS_SQL = f"""
SELECT arrival, position, symbol, timestamp, open, high, low, close, volume, vwap, transactions
FROM ({DECODED_POLYGON})"""

DECODE_SCHWAB_PAYLOADS_SQL = f"""
SELECT arrival, position, symbol, timestamp, open, high, low, close, volume, vwap, transactions
FROM ({DECODED_SCHWAB})"""

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT vendor, arrival, position, epoch_ms, timestamp,
       timezone('America/New_York', timezone('UTC', timestamp)) AS local_time
FROM {DECODED_BOTH}"""


def _quarantine(vendor: str) -> str:
    lst = "results" if vendor == "polygon" else "candles"
    is_object = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
    has_bars = (f"CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
                f"AND json_type(json_extract(body, '$.{lst}')) = 'ARRAY' "
                f"THEN json_array_length(json_extract(body, '$.{lst}')) > 0 ELSE false END")
    return f"""
    SELECT arrival, '{vendor}' AS vendor, upper(trim(symbol)) AS symbol, landed_at,
           CASE WHEN NOT ({is_object}) THEN 'invalid_json'
                WHEN json_extract_string(body, '$.status') = 'ERROR' THEN 'error_status'
                ELSE 'no_bars' END AS reason
    FROM {vendor}_payloads
    WHERE NOT ({has_bars})"""


QUARANTINE_BAD_PAYLOADS_SQL = f"{_quarantine('polygon')} UNION ALL {_quarantine('schwab')}"

_FIRST_LANDED = f"""
SELECT * FROM {DECODED_BOTH}
WHERE timestamp IS NOT NULL AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY arrival, position) = 1"""

_NEW_BARS = f"""
SELECT f.* FROM ({_FIRST_LANDED}) f
WHERE NOT EXISTS (SELECT 1 FROM stored_bars s
                  WHERE upper(trim(s.symbol)) = f.symbol AND s.timestamp = f.timestamp)"""

UPSERT_BARS_SQL = f"""
SELECT {BAR_COLS} FROM stored_bars
UNION ALL
SELECT {BAR_COLS} FROM ({_NEW_BARS})"""

BAR_CONFLICTS_SQL = f"""
SELECT d.arrival, d.position, d.symbol, d.timestamp, s.close AS stored_close, d.close AS landed_close,
       s.volume AS stored_volume, d.volume AS landed_volume
FROM {DECODED_BOTH} d
JOIN stored_bars s ON upper(trim(s.symbol)) = d.symbol AND s.timestamp = d.timestamp
WHERE coalesce(d.open <> s.open, false) OR coalesce(d.high <> s.high, false)
   OR coalesce(d.low <> s.low, false) OR coalesce(d.close <> s.close, false)
   OR coalesce(d.volume <> s.volume, false)"""

PAYLOAD_COVERAGE_SQL = f"""
WITH p AS (SELECT arrival, 'polygon' AS vendor, upper(trim(symbol)) AS symbol FROM polygon_payloads
           UNION ALL
           SELECT arrival, 'schwab', upper(trim(symbol)) FROM schwab_payloads),
     nb AS (SELECT arrival, count(*) AS n_bars FROM {DECODED_BOTH} GROUP BY arrival),
     marks AS (SELECT upper(trim(symbol)) AS symbol, max(timestamp) AS mark FROM stored_bars GROUP BY 1),
     added AS (SELECT n.arrival, count(*) AS n_new, count(*) FILTER (WHERE n.timestamp < m.mark) AS n_late
               FROM ({_NEW_BARS}) n LEFT JOIN marks m ON m.symbol = n.symbol GROUP BY n.arrival)
SELECT p.arrival, p.vendor, p.symbol, coalesce(nb.n_bars, 0) AS n_bars, coalesce(added.n_new, 0) AS n_new,
       coalesce(nb.n_bars, 0) - coalesce(added.n_new, 0) AS n_repeat, coalesce(added.n_late, 0) AS n_late
FROM p LEFT JOIN nb USING (arrival) LEFT JOIN added USING (arrival)"""

SCAN_BARS_SQL = """
SELECT b.* FROM stored_bars b WHERE b.symbol IN (SELECT symbol FROM symbols WHERE active)"""

STORE_INVENTORY_SQL = """
SELECT symbol, count(*) AS n_bars, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT CAST(timestamp AS DATE)) AS n_days
FROM stored_bars GROUP BY symbol"""

LATEST_BARS_SQL = """
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS INTEGER) AS rank
               FROM stored_bars) WHERE rank <= 5"""

RECENT_BARS_SQL = """
SELECT * FROM stored_bars WHERE timestamp >= TIMESTAMP '2024-06-29 00:00:00' - INTERVAL 200 DAY"""

DEDUPE_TRADES_SQL = """
SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id) = 1"""


def _bucket(col: str, minutes: int) -> str:
    size = minutes * 60_000_000
    return f"make_timestamp((epoch_us({col}) // {size}) * {size})"


TRADES_TO_BARS_SQL = f"""
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, price, size FROM trades
           WHERE price IS NOT NULL AND size IS NOT NULL)
SELECT symbol, {_bucket('ts', 5)} AS timestamp,
       first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close, sum(CAST(size AS DOUBLE)) AS volume,
       CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(CAST(size AS DOUBLE)) END AS vwap,
       count(*) AS transactions
FROM t GROUP BY 1, 2"""

RESAMPLE_BARS_SQL = f"""
SELECT symbol, {_bucket('timestamp', 60)} AS timestamp,
       first(open ORDER BY timestamp) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY timestamp) AS close, sum(volume) AS volume,
       CASE WHEN sum(volume) FILTER (WHERE vwap IS NOT NULL) <> 0
            THEN sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL)
                 / sum(volume) FILTER (WHERE vwap IS NOT NULL) END AS vwap,
       sum(transactions) AS transactions
FROM stored_bars GROUP BY 1, 2"""

_MARKS = """
SELECT s.symbol, s.vendor, s.bar_minutes, max(b.timestamp) AS last_timestamp, count(b.timestamp) AS n_bars
FROM symbols s LEFT JOIN stored_bars b ON b.symbol = s.symbol
GROUP BY s.symbol, s.vendor, s.bar_minutes"""

HIGH_WATER_MARK_SQL = f"SELECT symbol, last_timestamp, n_bars FROM ({_MARKS})"

STALE_SERIES_SQL = f"""
SELECT symbol, last_timestamp,
       last_timestamp IS NULL OR last_timestamp + bar_minutes * INTERVAL 1 MINUTE < {AS_OF_REFRESH} AS stale
FROM ({_MARKS})"""

REFRESH_RANGE_SQL = f"""
SELECT symbol, vendor,
       coalesce(last_timestamp + bar_minutes * INTERVAL 1 MINUTE,
                {AS_OF_REFRESH} - (CASE vendor WHEN 'schwab' THEN 10 ELSE 730 END) * INTERVAL 1 DAY) AS range_start,
       CASE WHEN vendor = 'schwab'
            THEN least({AS_OF_REFRESH}, CAST(CAST({AS_OF_REFRESH} AS DATE) AS TIMESTAMP) + INTERVAL 21 HOUR)
            ELSE {AS_OF_REFRESH} END AS range_end
FROM ({_MARKS})"""

BACKFILL_RANGES_SQL = f"""
WITH r AS (SELECT *, (CASE vendor WHEN 'schwab' THEN 10 ELSE 90 END) * BIGINT '86400000000' AS len_us
           FROM ({REFRESH_RANGE_SQL}) WHERE range_start < range_end),
     p AS (SELECT *, unnest(range(CAST(ceil((epoch_us(range_end) - epoch_us(range_start)) / len_us) AS BIGINT))) AS piece
           FROM r)
SELECT symbol, vendor, CAST(piece AS INTEGER) AS piece,
       make_timestamp(epoch_us(range_start) + piece * len_us) AS piece_start,
       least(make_timestamp(epoch_us(range_start) + (piece + 1) * len_us), range_end) AS piece_end
FROM p"""

_LOCAL_AS_OF = f"timezone('America/New_York', timezone('UTC', {AS_OF_REFRESH}))"

PLAN_REFRESH_SQL = f"""
SELECT * FROM ({BACKFILL_RANGES_SQL})
WHERE vendor <> 'schwab'
   OR (isodow({_LOCAL_AS_OF}) BETWEEN 1 AND 5
       AND CAST({_LOCAL_AS_OF} AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00')"""

MARKET_HOURS_FLAG_SQL = """
SELECT symbol, timestamp,
       isodow(l) BETWEEN 1 AND 5 AND CAST(l AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00' AS in_session
FROM (SELECT b.symbol, b.timestamp,
             timezone(coalesce(s.timezone, 'America/New_York'), timezone('UTC', b.timestamp)) AS l
      FROM stored_bars b LEFT JOIN symbols s ON s.symbol = b.symbol)"""

TIME_INDEX_SQL = """
SELECT symbol, timestamp, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) - 1 AS time_idx
FROM stored_bars"""

MULTI_STEP_TARGETS_SQL = "SELECT * FROM (SELECT symbol, timestamp, close, " + ", ".join(
    f"lead(close, {k}) OVER (PARTITION BY symbol ORDER BY timestamp) AS target_{k}" for k in range(1, 13)
) + " FROM stored_bars) WHERE target_12 IS NOT NULL"

CHRONO_SPLIT_SQL = f"""
SELECT symbol, timestamp, time_idx,
       CASE WHEN time_idx <= floor(max(time_idx) OVER (PARTITION BY symbol) * (1.0::DOUBLE - 0.1::DOUBLE))
            THEN 'train' ELSE 'validation' END AS split
FROM ({TIME_INDEX_SQL})"""

SEQUENCE_WINDOWS_SQL = """
SELECT symbol, origin, time_idx, encoder_close, encoder_volume, target FROM (
  SELECT symbol, timestamp AS origin,
         row_number() OVER w - 1 AS time_idx,
         list(close) OVER (w ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS encoder_close,
         list(volume) OVER (w ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS encoder_volume,
         list(close) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS target
  FROM stored_bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))
WHERE time_idx >= 47 AND len(target) = 12"""

SMA_SQL = "SELECT symbol, timestamp, " + ", ".join(
    f"CASE WHEN row_number() OVER w >= {p} THEN avg(close) OVER (w ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW) END AS ma_{p}"
    for p in (20, 50, 60, 120, 200, 300)
) + " FROM stored_bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)"

DAILY_VWAP_SQL = """
SELECT symbol, timestamp,
       CASE WHEN sum(volume) OVER w <> 0
            THEN sum((high + low + close) / 3.0 * volume) OVER w / sum(volume) OVER w END AS vwap
FROM stored_bars
WINDOW w AS (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY timestamp
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BOLLINGER_SQL = """
SELECT symbol, timestamp, upper AS bollinger_upper, lower AS bollinger_lower, upper - lower AS acceleration_band
FROM (SELECT symbol, timestamp,
             CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER f + 2 * stddev_pop(close) OVER f END AS upper,
             CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER f - 2 * stddev_pop(close) OVER f END AS lower
      FROM stored_bars
      WINDOW w AS (PARTITION BY symbol ORDER BY timestamp),
             f AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))"""

_STOCH_N = (5, 10, 15, 20, 25, 30)

STOCHASTIC_SQL = (
    "WITH r AS (SELECT symbol, timestamp, row_number() OVER w AS rn, " + ", ".join(
        f"CASE WHEN row_number() OVER w >= {n} THEN coalesce(100 * (close - min(low) OVER (w ROWS {n - 1} PRECEDING)) "
        f"/ nullif(max(high) OVER (w ROWS {n - 1} PRECEDING) - min(low) OVER (w ROWS {n - 1} PRECEDING), 0), 0) END AS raw_{n}"
        for n in _STOCH_N)
    + " FROM stored_bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)), "
    + "k AS (SELECT symbol, timestamp, rn, " + ", ".join(
        f"CASE WHEN rn >= {n + 2} THEN avg(raw_{n}) OVER (w ROWS 2 PRECEDING) END AS stoch_k_{n}" for n in _STOCH_N)
    + " FROM r WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)) "
    + "SELECT symbol, timestamp, " + ", ".join(f"stoch_k_{n}" for n in _STOCH_N) + ", " + ", ".join(
        f"CASE WHEN rn >= {n + 4} THEN avg(stoch_k_{n}) OVER (w ROWS 2 PRECEDING) END AS stoch_d_{n}"
        for n in _STOCH_N)
    + " FROM k WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)")

LATEST_FORECASTS_SQL = """
SELECT forecast_id, run_id, model, symbol, origin, step, prediction, made_at FROM forecasts
QUALIFY row_number() OVER (PARTITION BY run_id, symbol, origin, step ORDER BY made_at DESC, forecast_id DESC) = 1"""

FORECAST_WIDE_SQL = "SELECT run_id, any_value(model) AS model, symbol, origin, " + ", ".join(
    f"max(prediction) FILTER (WHERE step = {k}) AS step_{k}" for k in range(1, 13)
) + " FROM forecasts GROUP BY run_id, symbol, origin"

FORECAST_REPORT_SQL = f"""
SELECT run_id, symbol, origin, concat_ws(', ', {', '.join(f"printf('%.3f', step_{k})" for k in range(1, 13))}) AS prices
FROM ({FORECAST_WIDE_SQL})
WHERE {' AND '.join(f'step_{k} IS NOT NULL' for k in range(1, 13))}"""

_SCORED = """
SELECT f.run_id, f.model, f.step, f.prediction, b2.close AS actual
FROM (SELECT run_id, symbol, origin, step, any_value(model) AS model, max(prediction) AS prediction
      FROM forecasts GROUP BY run_id, symbol, origin, step) f
JOIN (SELECT symbol, timestamp, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS rn
      FROM stored_bars) b ON b.symbol = f.symbol AND b.timestamp = f.origin
JOIN (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS rn
      FROM stored_bars) b2 ON b2.symbol = f.symbol AND b2.rn = b.rn + f.step
WHERE f.prediction IS NOT NULL AND f.step >= 1"""

FORECAST_METRICS_SQL = f"""
SELECT run_id, model, CAST(coalesce(step, 0) AS INTEGER) AS step, count(*) AS n,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       avg(abs(prediction - actual)) AS mae,
       CASE WHEN var_pop(actual) <> 0
            THEN 1 - avg((prediction - actual) * (prediction - actual)) / var_pop(actual) END AS r2
FROM ({_SCORED})
GROUP BY GROUPING SETS ((run_id, model, step), (run_id, model))"""

FORECAST_COVERAGE_SQL = """
WITH b AS (SELECT symbol, timestamp, count(*) OVER (PARTITION BY symbol ORDER BY timestamp DESC) - 1 AS later
           FROM stored_bars),
     v AS (SELECT DISTINCT run_id, symbol, origin, step FROM forecasts
           WHERE prediction IS NOT NULL AND step BETWEEN 1 AND 12),
     o AS (SELECT DISTINCT run_id, symbol, origin FROM forecasts),
     c AS (SELECT o.run_id, o.symbol, o.origin, count(v.step) AS n, count(v.step) FILTER (b.later >= v.step) AS realised,
                  count(v.step) FILTER (b.later < v.step) AS pending, count(v.step) FILTER (b.later IS NULL) AS unmatched
           FROM o LEFT JOIN v USING (run_id, symbol, origin)
                  LEFT JOIN b ON b.symbol = o.symbol AND b.timestamp = o.origin
           GROUP BY ALL)
SELECT run_id, symbol, count(*) AS n_origins, count(*) FILTER (n = 12) AS n_complete,
       CAST(sum(n) AS BIGINT) AS n_values, CAST(sum(realised) AS BIGINT) AS n_realised,
       CAST(sum(pending) AS BIGINT) AS n_pending, CAST(sum(unmatched) AS BIGINT) AS n_unmatched
FROM c GROUP BY run_id, symbol"""

FEATURE_IMPORTANCE_SQL = """
SELECT run_id, feature, feature_pos, n, mean_phi, mean_abs_phi,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY mean_abs_phi DESC NULLS LAST, feature_pos) AS INTEGER) AS rank
FROM (SELECT run_id, feature, min(feature_pos) AS feature_pos, count(phi) AS n, avg(phi) AS mean_phi,
             avg(abs(phi)) AS mean_abs_phi
      FROM attributions GROUP BY run_id, feature)"""

PRUNE_FEATURES_SQL = f"""
WITH i AS (SELECT run_id, feature, feature_pos, mean_abs_phi AS importance,
                  coalesce(mean_abs_phi < 0.01, true) AS cand
           FROM ({FEATURE_IMPORTANCE_SQL})),
     c AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS m,
                  sum(CAST(cand AS INTEGER)) OVER (PARTITION BY run_id) AS nc,
                  sum(CAST(cand AS INTEGER)) OVER (PARTITION BY run_id ORDER BY feature_pos, feature
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord
           FROM i)
SELECT run_id, feature, feature_pos, importance, cand AND (m - nc >= 5 OR ord <= m - 5) AS dropped FROM c"""

QUERIES = {
    "decode_polygon_payloads": DECODE_POLYGON_PAYLOADS_SQL,
    "decode_schwab_payloads": DECODE_SCHWAB_PAYLOADS_SQL,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS_SQL,
    "quarantine_bad_payloads": QUARANTINE_BAD_PAYLOADS_SQL,
    "bar_conflicts": BAR_CONFLICTS_SQL,
    "scan_bars": SCAN_BARS_SQL,
    "store_inventory": STORE_INVENTORY_SQL,
    "latest_bars": LATEST_BARS_SQL,
    "recent_bars": RECENT_BARS_SQL,
    "dedupe_trades": DEDUPE_TRADES_SQL,
    "high_water_mark": HIGH_WATER_MARK_SQL,
    "stale_series": STALE_SERIES_SQL,
    "refresh_range": REFRESH_RANGE_SQL,
    "backfill_ranges": BACKFILL_RANGES_SQL,
    "plan_refresh": PLAN_REFRESH_SQL,
    "market_hours_flag": MARKET_HOURS_FLAG_SQL,
    "time_index": TIME_INDEX_SQL,
    "multi_step_targets": MULTI_STEP_TARGETS_SQL,
    "chrono_split": CHRONO_SPLIT_SQL,
    "sma": SMA_SQL,
    "daily_vwap": DAILY_VWAP_SQL,
    "bollinger": BOLLINGER_SQL,
    "stochastic": STOCHASTIC_SQL,
    "latest_forecasts": LATEST_FORECASTS_SQL,
    "forecast_wide": FORECAST_WIDE_SQL,
    "forecast_report": FORECAST_REPORT_SQL,
    "forecast_coverage": FORECAST_COVERAGE_SQL,
    "feature_importance": FEATURE_IMPORTANCE_SQL,
    "prune_features": PRUNE_FEATURES_SQL,
}
