"""Reference SQL (DuckDB dialect) for the capture and landing queries.

Each constant is a complete query over ``feed_responses`` and ``landing_files``
registered as views under their own names; the tests compare the Spark
functions in :mod:`snapmart.sources.feeds` and :mod:`snapmart.sources.landing`
with them. Timestamps come out as naive UTC values.
"""

from __future__ import annotations

# Numeric and integer text accepted in number fields (same rules as the Spark side).
_NUMERIC = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _double(v: str) -> str:
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({v} AS DOUBLE) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_matches({v} ->> '$', '{_NUMERIC}') "
            f"THEN TRY_CAST(trim({v} ->> '$') AS DOUBLE) END")


def _integer(v: str) -> str:
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST({v} AS BIGINT) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_matches({v} ->> '$', '{_INTEGER}') "
            f"THEN TRY_CAST(trim({v} ->> '$') AS BIGINT) END")


def _text(v: str) -> str:
    return f"CASE WHEN json_type({v}) = 'VARCHAR' THEN {v} ->> '$' END"


def _iso(v: str) -> str:
    return f"timezone('UTC', CASE WHEN json_type({v}) = 'VARCHAR' THEN TRY_CAST(trim({v} ->> '$') AS TIMESTAMPTZ) END)"


_PRICE_DOUBLES = ["current_price", "market_cap"]
_PRICE_DOUBLES_2 = ["total_volume", "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h",
                    "market_cap_change_24h", "circulating_supply", "total_supply", "max_supply"]


def _price_columns(e: str) -> str:
    cols = [f"{_text(f'({e} -> ' + repr(k) + ')')} AS {n}" for k, n in [("id", "coin_id"), ("symbol", "symbol"), ("name", "name")]]
    cols += [f"{_double(f'({e} -> ' + repr(m) + ')')} AS {m}" for m in _PRICE_DOUBLES]
    cols.append(f"{_integer(f'({e} -> ' + repr('market_cap_rank') + ')')} AS market_cap_rank")
    cols += [f"{_double(f'({e} -> ' + repr(m) + ')')} AS {m}" for m in _PRICE_DOUBLES_2]
    cols.append(f"{_iso(f'({e} -> ' + repr('last_updated') + ')')} AS last_updated")
    return ",\n  ".join(cols)


# Parsed bodies with their record arrays and first elements.
_RESPONSES = """
WITH r AS (
  SELECT request_id, feed, requested_at, received_at, http_status,
         CASE WHEN json_valid(body) THEN json(body) END AS j
  FROM feed_responses
), a AS (
  SELECT *, CASE WHEN feed = 'prices' AND json_type(j) = 'ARRAY' THEN j
                 WHEN feed = 'sentiment' AND json_type(j) = 'OBJECT' AND json_type(j -> 'data') = 'ARRAY' THEN j -> 'data' END AS arr
  FROM r
)
"""


def _validate(feed: str, keys: list[str]) -> str:
    key_list = "[" + ", ".join(f"'{k}'" for k in keys) + "]"
    missing = f"list_filter({key_list}, lambda k: NOT list_contains(json_keys(arr -> 0), k))"
    return _RESPONSES + f"""
SELECT request_id,
  coalesce(http_status = 200 AND json_array_length(arr) > 0, false)
    AND (json_type(arr -> 0) <> 'OBJECT' OR len({missing}) = 0) AS valid,
  CASE WHEN http_status = 200 AND json_array_length(arr) > 0
       THEN CASE WHEN json_type(arr -> 0) = 'OBJECT' THEN {missing} ELSE []::VARCHAR[] END END AS missing_keys
FROM a WHERE feed = '{feed}'
"""


PRICE_PAYLOAD_VALIDATE = _validate("prices", ["id", "symbol", "name", "current_price", "market_cap"])
SENTIMENT_PAYLOAD_VALIDATE = _validate("sentiment", ["value", "value_classification", "timestamp"])

PRICE_RESPONSE_DECODE = _RESPONSES + f""", e AS (
  SELECT request_id, i + 1 AS position, arr -> CAST(i AS INTEGER) AS el
  FROM a, range(0, CAST(coalesce(json_array_length(arr), 0) AS BIGINT)) t(i)
  WHERE feed = 'prices' AND http_status = 200
)
SELECT request_id, CAST(position AS BIGINT) AS position,
  {_price_columns("el")}
FROM e WHERE json_type(el) = 'OBJECT'
"""

SENTIMENT_RESPONSE_DECODE = _RESPONSES + f""", e AS (
  SELECT request_id, i + 1 AS position, arr -> CAST(i AS INTEGER) AS el
  FROM a, range(0, CAST(coalesce(json_array_length(arr), 0) AS BIGINT)) t(i)
  WHERE feed = 'sentiment' AND http_status = 200
)
SELECT request_id, CAST(position AS BIGINT) AS position,
  {_integer("(el -> 'value')")} AS value,
  el ->> 'value_classification' AS value_classification,
  timezone('UTC', to_timestamp({_integer("(el -> 'timestamp')")})) AS reading_timestamp,
  {_integer("(el -> 'time_until_update')")} AS time_until_update
FROM e WHERE json_type(el) = 'OBJECT'
"""

CAPTURE_AUDIT = """
SELECT feed, date_trunc('hour', timezone('UTC', requested_at)) AS hour,
  CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 200 THEN 'ok' WHEN http_status = 429 THEN 'rate_limited'
       WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome,
  count(*) AS requests,
  avg((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS mean_latency_s
FROM feed_responses GROUP BY ALL
"""

_LOGICAL = r"^raw/(prices|sentiment)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]+$"

_MANIFEST = f"""
WITH m AS (
  SELECT *, split_part(file_path, '/', 1) AS bucket,
         CASE WHEN strpos(file_path, '/') > 0 THEN substr(file_path, strpos(file_path, '/') + 1) ELSE '' END AS rest
  FROM landing_files
), l AS (
  SELECT *, starts_with(rest, 'data/') AS legacy,
         CASE WHEN starts_with(rest, 'data/') THEN substr(rest, 6) ELSE rest END AS logical_path
  FROM m
), manifest AS (
  SELECT file_path, bucket, logical_path, legacy,
    CASE WHEN regexp_matches(logical_path, '{_LOGICAL}') THEN regexp_extract(logical_path, '{_LOGICAL}', 1) END AS feed,
    CASE WHEN regexp_matches(logical_path, '{_LOGICAL}') THEN try_strptime(
      regexp_extract(logical_path, '{_LOGICAL}', 2) || '-' || regexp_extract(logical_path, '{_LOGICAL}', 3) || '-' ||
      regexp_extract(logical_path, '{_LOGICAL}', 4) || ' ' || regexp_extract(logical_path, '{_LOGICAL}', 5), '%Y-%m-%d %H') END AS folder_hour,
    ends_with(file_path, '.json') AS is_json, size_bytes, timezone('UTC', modified_at) AS modified_at, content
  FROM l
)
"""

LANDING_MANIFEST = _MANIFEST + """
SELECT file_path, bucket, logical_path, legacy, feed, CAST(folder_hour AS TIMESTAMP) AS folder_hour, is_json, size_bytes, modified_at
FROM manifest
"""

LANDING_FILE_BATCH = _MANIFEST + """
SELECT file_path, size_bytes FROM manifest WHERE starts_with(logical_path, 'raw/prices/') ORDER BY file_path LIMIT 10
"""

LANDING_SCAN = _MANIFEST + f""", p AS (
  SELECT file_path, feed,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN json(content) END AS j
  FROM manifest WHERE is_json
)
SELECT file_path, j IS NOT NULL AS parsed, j IS NULL AS quarantined,
  CASE WHEN j IS NOT NULL THEN {_iso("(j -> 'fetch_timestamp')")} END AS fetch_timestamp,
  CASE WHEN j IS NULL THEN NULL
       WHEN list_contains(json_keys(j), 'source') THEN j ->> 'source'
       WHEN feed = 'prices' THEN 'coingecko' WHEN feed = 'sentiment' THEN 'feargreed_index' END AS source,
  CASE WHEN j IS NULL THEN NULL WHEN NOT list_contains(json_keys(j), 'data') THEN 'missing'
       WHEN json_type(j -> 'data') = 'ARRAY' THEN 'array' WHEN json_type(j -> 'data') = 'OBJECT' THEN 'object'
       ELSE 'other' END AS data_kind,
  CASE WHEN json_type(j -> 'data') = 'ARRAY' THEN CAST(json_array_length(j -> 'data') AS BIGINT) END AS n_elements,
  CASE WHEN j IS NOT NULL THEN {_integer("(j -> 'num_records')")} END AS declared_records
FROM p
"""

# Every capture or landing query with reference SQL, by query name.
LANDING_SQL = {
    "price_payload_validate": PRICE_PAYLOAD_VALIDATE,
    "sentiment_payload_validate": SENTIMENT_PAYLOAD_VALIDATE,
    "price_response_decode": PRICE_RESPONSE_DECODE,
    "sentiment_response_decode": SENTIMENT_RESPONSE_DECODE,
    "capture_audit": CAPTURE_AUDIT,
    "landing_manifest": LANDING_MANIFEST,
    "landing_file_batch": LANDING_FILE_BATCH,
    "landing_scan": LANDING_SCAN,
}
