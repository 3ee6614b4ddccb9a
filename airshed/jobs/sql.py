"""SQL fragments shared by the DuckDB statements that state job results."""

# The current version of the feature table: per (station_id, datetime) the write with the highest ingest_seq.
CURRENT_READINGS = """cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY ingest_seq DESC) AS _rn
    FROM station_readings) t WHERE _rn = 1)"""

# The readings that the feed ends up with, one per station and time.
FEED_READINGS = """u AS (SELECT s.station_id, f.collected_at AS datetime, f.payload, row_number() OVER (
   PARTITION BY s.station_id, f.collected_at ORDER BY f.received_at DESC, f.message_id DESC) AS rn
   FROM (SELECT * FROM feed_payloads WHERE json_valid(payload)) f JOIN stations s USING (station_code)
   WHERE json_extract_string(payload, '$.status') = 'ok' AND json_type(payload, '$.data') = 'OBJECT'
     AND len(json_keys(payload, '$.data')) > 0),
 feed AS (SELECT station_id, datetime, payload, TRY_CAST(json_extract_string(payload, '$.data.aqi') AS DOUBLE) AS aqi
   FROM u WHERE rn = 1)"""


def is_nan(c: str) -> str:
    """True for NaN. Written with isfinite/isinf, which recognise every NaN bit pattern."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END)"


def valid(c: str) -> str:
    """NULL for NULL, NaN and the -1 sentinel."""
    return f"(CASE WHEN (isfinite({c}) OR isinf({c})) AND {c} <> -1 THEN {c} END)"
