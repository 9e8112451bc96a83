"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a complete query over the raw tables registered as views
under their own names (``stg_prices_raw``, ``stg_sentiment_raw``). The tests
run them in DuckDB and compare the Spark plans' results with them. They are
written for plainness, not speed: windows over whole keys, no skew handling.
Timestamps are compared as naive UTC values.
"""

from __future__ import annotations

# Cleaned views, the star models and the kept snapshot rows, shared by all queries.
STAR_CTES = """
WITH stg_prices AS (
  SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h,
         low_24h, price_change_24h, price_change_percentage_24h, market_cap_change_24h,
         circulating_supply, total_supply, max_supply,
         timezone('UTC', last_updated) AS last_updated, timezone('UTC', fetch_timestamp) AS fetch_timestamp, source
  FROM stg_prices_raw WHERE current_price IS NOT NULL
), stg_sentiment AS (
  SELECT value, value_classification, timezone('UTC', "timestamp") AS "timestamp",
         timezone('UTC', fetch_timestamp) AS fetch_timestamp, source
  FROM stg_sentiment_raw WHERE value IS NOT NULL
), snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, fetch_timestamp ORDER BY
      last_updated DESC NULLS LAST, source DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST,
      current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
      total_volume DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST,
      price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST,
      market_cap_change_24h DESC NULLS LAST, circulating_supply DESC NULLS LAST,
      total_supply DESC NULLS LAST, max_supply DESC NULLS LAST) AS rn
    FROM stg_prices WHERE coin_id IS NOT NULL) WHERE rn = 1
), fact_price_snapshots AS (
  SELECT md5(coin_id || '-' || strftime(fetch_timestamp, '%Y-%m-%d %H:%M:%S.%f')) AS snapshot_id,
         md5(coin_id) AS coin_key, strftime(fetch_timestamp, '%Y%m%d%H%M%S') AS timestamp_key,
         current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h,
         price_change_percentage_24h, market_cap_change_24h, circulating_supply, total_supply, max_supply,
         source AS data_source
  FROM snap
), dim_coin AS (
  SELECT md5(coin_id) AS coin_key, coin_id, symbol, name,
         (SELECT max(fetch_timestamp) FROM stg_prices WHERE coin_id IS NOT NULL) AS effective_date,
         TIMESTAMP '2099-12-31 00:00:00' AS expiry_date, true AS is_current
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY fetch_timestamp DESC,
      last_updated DESC NULLS LAST, source DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST,
      current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
      total_volume DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST,
      price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST,
      market_cap_change_24h DESC NULLS LAST, circulating_supply DESC NULLS LAST,
      total_supply DESC NULLS LAST, max_supply DESC NULLS LAST) AS rn
    FROM stg_prices WHERE coin_id IS NOT NULL) WHERE rn = 1
), instants AS (
  SELECT fetch_timestamp AS ts FROM stg_prices UNION ALL SELECT fetch_timestamp FROM stg_sentiment
), dim_timestamp AS (
  SELECT k AS timestamp_key, ts AS "timestamp", CAST(ts AS DATE) AS date, hour(ts) AS hour,
         dayofweek(ts) + 1 AS day_of_week, strftime(ts, '%A') AS day_name,
         CAST(strftime(ts, '%U') AS BIGINT) AS week_of_year, month(ts) AS month,
         strftime(ts, '%B') AS month_name, quarter(ts) AS quarter, year(ts) AS year,
         dayofweek(ts) IN (0, 6) AS is_weekend
  FROM (SELECT strftime(ts, '%Y%m%d%H%M%S') AS k, min(ts) AS ts FROM instants WHERE ts IS NOT NULL GROUP BY 1)
), fact_sentiment AS (
  SELECT md5(coalesce(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '_null_')) AS sentiment_id,
         strftime(fetch_timestamp, '%Y%m%d%H%M%S') AS timestamp_key, value AS sentiment_value,
         value_classification AS sentiment_classification, source AS data_source
  FROM (SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY fetch_timestamp DESC,
      value DESC NULLS LAST, value_classification DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM stg_sentiment) WHERE rn = 1
), price_projection AS (
  SELECT md5(coalesce(coin_id, '_null_') || '-' || strftime(fetch_timestamp, '%Y-%m-%d %H:%M:%S.%f')) AS snapshot_id,
         md5(coalesce(coin_id, '_null_')) AS coin_key, strftime(fetch_timestamp, '%Y%m%d%H%M%S') AS timestamp_key,
         current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h,
         price_change_percentage_24h, market_cap_change_24h, circulating_supply, total_supply, max_supply,
         source AS data_source
  FROM stg_prices
), sentiment_projection AS (
  SELECT md5(coalesce(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '_null_')) AS sentiment_id,
         strftime(fetch_timestamp, '%Y%m%d%H%M%S') AS timestamp_key, value AS sentiment_value,
         value_classification AS sentiment_classification, source AS data_source
  FROM stg_sentiment
)
"""

STG_PRICES = STAR_CTES + "SELECT * FROM stg_prices"
STG_SENTIMENT = STAR_CTES + "SELECT * FROM stg_sentiment"
DIM_COIN = STAR_CTES + "SELECT * FROM dim_coin"
DIM_TIMESTAMP = STAR_CTES + "SELECT * FROM dim_timestamp"
FACT_PRICE_SNAPSHOTS = STAR_CTES + "SELECT * FROM fact_price_snapshots"
FACT_SENTIMENT = STAR_CTES + "SELECT * FROM fact_sentiment"

HIGH_WATER_FILTER = STAR_CTES + """
SELECT * FROM stg_prices
WHERE fetch_timestamp > (SELECT max(fetch_timestamp) FROM stg_prices WHERE fetch_timestamp < TIMESTAMP '2024-01-20 00:00:00')
"""

LATEST_PER_COIN = STAR_CTES + """
SELECT f.coin_key, f.snapshot_id, t."timestamp", f.current_price, f.market_cap, f.price_change_percentage_24h
FROM (SELECT *, row_number() OVER (PARTITION BY coin_key ORDER BY timestamp_key DESC, snapshot_id) AS rn
      FROM fact_price_snapshots) f
LEFT JOIN dim_timestamp t USING (timestamp_key) WHERE rn = 1
"""

LATEST_SNAPSHOT = STAR_CTES + """
SELECT * FROM fact_price_snapshots WHERE timestamp_key = (SELECT max(timestamp_key) FROM fact_price_snapshots)
"""

TOP_COINS_BY_MARKET_CAP = STAR_CTES + """
SELECT row_number() OVER (ORDER BY l.market_cap DESC NULLS LAST, l.coin_key) AS rank, c.name, c.symbol,
       l.current_price, l.market_cap, l.price_change_percentage_24h
FROM (SELECT *, row_number() OVER (PARTITION BY coin_key ORDER BY timestamp_key DESC, snapshot_id) AS rn
      FROM fact_price_snapshots) l
LEFT JOIN dim_coin c USING (coin_key) WHERE rn = 1
ORDER BY rank LIMIT 10
"""

PRICE_TRENDS = STAR_CTES + """, leaders AS (
  SELECT coin_key FROM fact_price_snapshots
  WHERE timestamp_key = (SELECT max(timestamp_key) FROM fact_price_snapshots)
  ORDER BY market_cap DESC NULLS LAST, coin_key LIMIT 5)
SELECT c.name, t."timestamp", f.current_price, f.snapshot_id
FROM fact_price_snapshots f JOIN dim_coin c USING (coin_key) JOIN dim_timestamp t USING (timestamp_key)
WHERE f.coin_key IN (SELECT coin_key FROM leaders)
ORDER BY t."timestamp", c.name
"""

SERIES_BY_COIN = STAR_CTES + """
SELECT f.coin_key, c.name, count(*) AS points,
       list({'timestamp': t."timestamp", 'current_price': f.current_price} ORDER BY t."timestamp", f.snapshot_id) AS series
FROM fact_price_snapshots f JOIN dim_timestamp t USING (timestamp_key) LEFT JOIN dim_coin c USING (coin_key)
GROUP BY f.coin_key, c.name
"""

SENTIMENT_VS_PRICE = STAR_CTES + """, by_key AS (
  SELECT timestamp_key, sum(price_change_percentage_24h) AS s, count(price_change_percentage_24h) AS n
  FROM fact_price_snapshots GROUP BY 1)
SELECT s.sentiment_value, s.sentiment_classification, t.date,
       CASE WHEN sum(b.n) > 0 THEN sum(b.s) / sum(b.n) END AS avg_price_change
FROM fact_sentiment s JOIN dim_timestamp t USING (timestamp_key) LEFT JOIN by_key b USING (timestamp_key)
GROUP BY ALL ORDER BY t.date
"""

INSIGHT_SUMMARY = (
    "SELECT avg(sentiment_value) AS mean_sentiment,\n"
    "  (SELECT sentiment_classification FROM r WHERE sentiment_classification IS NOT NULL\n"
    "   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS modal_classification,\n"
    "  avg(avg_price_change) AS mean_price_change, count(*) AS n_rows\n"
    "FROM r HAVING count(*) > 0"
)
INSIGHT_SUMMARY = STAR_CTES + """, by_key AS (
  SELECT timestamp_key, sum(price_change_percentage_24h) AS s, count(price_change_percentage_24h) AS n
  FROM fact_price_snapshots GROUP BY 1
), r AS (
  SELECT s.sentiment_value, s.sentiment_classification, t.date,
         CASE WHEN sum(b.n) > 0 THEN sum(b.s) / sum(b.n) END AS avg_price_change
  FROM fact_sentiment s JOIN dim_timestamp t USING (timestamp_key) LEFT JOIN by_key b USING (timestamp_key)
  GROUP BY ALL)
""" + INSIGHT_SUMMARY

MARKET_DOMINANCE = STAR_CTES + """, newest AS (
  SELECT * FROM fact_price_snapshots WHERE timestamp_key = (SELECT max(timestamp_key) FROM fact_price_snapshots))
SELECT n.snapshot_id, n.coin_key, c.name, n.market_cap,
       CASE WHEN (SELECT sum(market_cap) FROM newest) <> 0
            THEN n.market_cap * 100.0 / (SELECT sum(market_cap) FROM newest) END AS dominance_pct
FROM newest n LEFT JOIN dim_coin c USING (coin_key)
"""

VOLATILITY_RANKING = STAR_CTES + """, s AS (
  SELECT coin_key, count(price_change_percentage_24h) AS n_values,
         CASE WHEN count(price_change_percentage_24h) >= 2 THEN stddev_samp(price_change_percentage_24h) END AS volatility
  FROM fact_price_snapshots GROUP BY 1)
SELECT row_number() OVER (ORDER BY volatility DESC NULLS LAST, coin_key) AS rank, s.coin_key, c.name,
       s.volatility, s.n_values
FROM s LEFT JOIN dim_coin c USING (coin_key) ORDER BY rank LIMIT 10
"""

HOURLY_PATTERNS = STAR_CTES + """
SELECT t.hour, avg(f.price_change_percentage_24h) AS avg_change, count(*) AS rows
FROM fact_price_snapshots f JOIN dim_timestamp t USING (timestamp_key) GROUP BY 1 ORDER BY 1
"""

FEED_HEALTH_DAILY = STAR_CTES + """, inst AS (
  SELECT DISTINCT fetch_timestamp AS ts FROM stg_prices
), gaps AS (
  SELECT CAST(ts AS DATE) AS date,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (ORDER BY ts))) / 1e6 AS gap FROM inst
), stats AS (
  SELECT CAST(fetch_timestamp AS DATE) AS date, count(DISTINCT fetch_timestamp) AS snapshots, count(*) AS rows,
         count(DISTINCT coin_id) AS coins FROM stg_prices GROUP BY 1)
SELECT s.date, s.snapshots, s.rows, s.coins, (SELECT max(gap) FROM gaps g WHERE g.date = s.date) AS max_gap_s
FROM stats s ORDER BY s.date
"""

# Exact counts the approximate daily coin count is held to (within 5%); not a report's exact result.
EXACT_DAILY_COIN_COUNT = STAR_CTES + """
SELECT CAST(fetch_timestamp AS DATE) AS date, count(*) AS rows, count(DISTINCT coin_id) AS coins
FROM stg_prices GROUP BY 1 ORDER BY 1
"""

SENTIMENT_ASOF_PRICE = STAR_CTES + """, fetches AS (
  SELECT fetch_timestamp AS p, sum(price_change_percentage_24h) AS s, count(price_change_percentage_24h) AS n
  FROM snap GROUP BY 1
), readings AS (
  SELECT s.sentiment_value, s.sentiment_classification, t.date, t."timestamp" AS f
  FROM fact_sentiment s JOIN dim_timestamp t USING (timestamp_key)
), matched AS (
  SELECT r.*, (SELECT max(p) FROM fetches WHERE p <= r.f) AS p FROM readings r
)
SELECT m.sentiment_value, m.sentiment_classification, m.date,
       CASE WHEN sum(x.n) > 0 THEN sum(x.s) / sum(x.n) END AS avg_price_change
FROM matched m LEFT JOIN fetches x ON x.p = m.p AND epoch_us(m.f) - epoch_us(m.p) <= 3600000000
GROUP BY ALL ORDER BY m.date
"""

SENTIMENT_PRICE_CORR = (
    "WITH a AS (" + SENTIMENT_ASOF_PRICE.replace("GROUP BY ALL ORDER BY m.date", "GROUP BY ALL") + ")\n"
    "SELECT count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_samp(sentiment_value) > 0\n"
    "  AND var_samp(avg_price_change) > 0 THEN corr(sentiment_value, avg_price_change) END AS correlation\n"
    "FROM a WHERE sentiment_value IS NOT NULL AND avg_price_change IS NOT NULL"
)

MOVEMENT_ALERTS = STAR_CTES + """, m AS (
  SELECT coin_id, fetch_timestamp, lag(current_price) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS previous_price,
         current_price FROM snap)
SELECT *, CASE WHEN previous_price <> 0 THEN 100.0 * (current_price / previous_price - 1) END AS pct_move
FROM m WHERE abs(CASE WHEN previous_price <> 0 THEN 100.0 * (current_price / previous_price - 1) END) >= 10
"""

COIN_RETURN_SERIES = STAR_CTES + """, m AS (
  SELECT coin_id, fetch_timestamp, current_price,
         lag(fetch_timestamp) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS previous_fetch_timestamp,
         lag(current_price) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS previous_price
  FROM snap)
SELECT *, CASE WHEN previous_price <> 0 THEN 100.0 * (current_price / previous_price - 1) END AS return_pct,
       CASE WHEN current_price > 0 AND previous_price > 0 THEN ln(current_price / previous_price) END AS log_return
FROM m
"""

RANK_STABILITY = STAR_CTES + """, m AS (
  SELECT coin_id, market_cap_rank,
         lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS prev,
         row_number() OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS rn
  FROM snap)
SELECT coin_id, count(*) AS pairs,
       count(*) FILTER (WHERE market_cap_rank IS DISTINCT FROM prev) AS rank_changes,
       avg(CASE WHEN market_cap_rank IS DISTINCT FROM prev THEN 1.0 ELSE 0.0 END) AS change_rate,
       avg(abs(market_cap_rank - prev)) AS mean_abs_rank_move
FROM m WHERE rn > 1 GROUP BY coin_id
"""

PRICE_SPIKE_ANOMALIES = STAR_CTES + """, w AS (
  SELECT coin_id, fetch_timestamp, current_price,
    avg(current_price) OVER prev AS window_mean, stddev_samp(current_price) OVER prev AS window_stddev,
    count(current_price) OVER prev AS n
  FROM snap WINDOW prev AS (PARTITION BY coin_id ORDER BY fetch_timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT coin_id, fetch_timestamp, current_price, window_mean, window_stddev,
       (current_price - window_mean) / window_stddev AS z_score
FROM w WHERE n >= 5 AND window_stddev > 0 AND abs(current_price - window_mean) > 3 * window_stddev
"""

MULTI_WINDOW_COMPARE = STAR_CTES + """
SELECT coin_id, fetch_timestamp, current_price,
  avg(current_price) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS mean_1h,
  avg(current_price) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS mean_24h,
  avg(current_price) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW) AS mean_7d
FROM snap
"""

DIM_COIN_SCD2 = STAR_CTES + """, flagged AS (
  SELECT coin_id, symbol, name, fetch_timestamp,
    row_number() OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS rn,
    lag(symbol) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS ps,
    lag(name) OVER (PARTITION BY coin_id ORDER BY fetch_timestamp) AS pn
  FROM snap
), starts AS (
  SELECT coin_id, symbol, name, fetch_timestamp AS effective_date FROM flagged
  WHERE rn = 1 OR symbol IS DISTINCT FROM ps OR name IS DISTINCT FROM pn)
SELECT md5(coin_id) AS coin_key, coin_id, symbol, name, effective_date,
  coalesce(lead(effective_date) OVER (PARTITION BY coin_id ORDER BY effective_date), TIMESTAMP '2099-12-31 00:00:00') AS expiry_date,
  lead(effective_date) OVER (PARTITION BY coin_id ORDER BY effective_date) IS NULL AS is_current
FROM starts
"""

SNAPSHOT_STAR_JOIN = STAR_CTES + """
SELECT f.*, c.coin_id, c.symbol, c.name, t."timestamp", t.date, t.hour, t.day_of_week, t.week_of_year, t.month, t.year
FROM fact_price_snapshots f JOIN dim_coin c USING (coin_key) JOIN dim_timestamp t USING (timestamp_key)
"""

QUALITY_REPORT = STAR_CTES + """, checks AS (
  SELECT 'stg_prices' AS model, 'coin_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM stg_prices WHERE coin_id IS NULL) AS failures
  UNION ALL SELECT 'stg_prices', 'current_price', 'not_null', (SELECT count(*) FROM stg_prices WHERE current_price IS NULL)
  UNION ALL SELECT 'stg_prices', 'fetch_timestamp', 'not_null', (SELECT count(*) FROM stg_prices WHERE fetch_timestamp IS NULL)
  UNION ALL SELECT 'stg_sentiment', 'value', 'not_null', (SELECT count(*) FROM stg_sentiment WHERE value IS NULL)
  UNION ALL SELECT 'stg_sentiment', 'fetch_timestamp', 'not_null', (SELECT count(*) FROM stg_sentiment WHERE fetch_timestamp IS NULL)
  UNION ALL SELECT 'dim_coin', 'coin_key', 'not_null', (SELECT count(*) FROM dim_coin WHERE coin_key IS NULL)
  UNION ALL SELECT 'dim_coin', 'coin_id', 'not_null', (SELECT count(*) FROM dim_coin WHERE coin_id IS NULL)
  UNION ALL SELECT 'dim_coin', 'coin_key', 'unique', (SELECT count(*) FROM (SELECT coin_key FROM dim_coin WHERE coin_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_timestamp', 'timestamp_key', 'not_null', (SELECT count(*) FROM dim_timestamp WHERE timestamp_key IS NULL)
  UNION ALL SELECT 'dim_timestamp', 'timestamp', 'not_null', (SELECT count(*) FROM dim_timestamp WHERE "timestamp" IS NULL)
  UNION ALL SELECT 'dim_timestamp', 'timestamp_key', 'unique', (SELECT count(*) FROM (SELECT timestamp_key FROM dim_timestamp WHERE timestamp_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_price_snapshots', 'snapshot_id', 'not_null', (SELECT count(*) FROM price_projection WHERE snapshot_id IS NULL)
  UNION ALL SELECT 'fact_price_snapshots', 'coin_key', 'not_null', (SELECT count(*) FROM price_projection WHERE coin_key IS NULL)
  UNION ALL SELECT 'fact_price_snapshots', 'timestamp_key', 'not_null', (SELECT count(*) FROM price_projection WHERE timestamp_key IS NULL)
  UNION ALL SELECT 'fact_price_snapshots', 'current_price', 'not_null', (SELECT count(*) FROM price_projection WHERE current_price IS NULL)
  UNION ALL SELECT 'fact_price_snapshots', 'snapshot_id', 'unique', (SELECT count(*) FROM (SELECT snapshot_id FROM price_projection WHERE snapshot_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_price_snapshots', 'coin_key', 'relationships', (SELECT count(*) FROM price_projection WHERE coin_key IS NOT NULL AND coin_key NOT IN (SELECT coin_key FROM dim_coin))
  UNION ALL SELECT 'fact_price_snapshots', 'timestamp_key', 'relationships', (SELECT count(*) FROM price_projection WHERE timestamp_key IS NOT NULL AND timestamp_key NOT IN (SELECT timestamp_key FROM dim_timestamp))
  UNION ALL SELECT 'fact_sentiment', 'sentiment_id', 'not_null', (SELECT count(*) FROM sentiment_projection WHERE sentiment_id IS NULL)
  UNION ALL SELECT 'fact_sentiment', 'timestamp_key', 'not_null', (SELECT count(*) FROM sentiment_projection WHERE timestamp_key IS NULL)
  UNION ALL SELECT 'fact_sentiment', 'sentiment_value', 'not_null', (SELECT count(*) FROM sentiment_projection WHERE sentiment_value IS NULL)
  UNION ALL SELECT 'fact_sentiment', 'sentiment_id', 'unique', (SELECT count(*) FROM (SELECT sentiment_id FROM sentiment_projection WHERE sentiment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sentiment', 'timestamp_key', 'relationships', (SELECT count(*) FROM sentiment_projection WHERE timestamp_key IS NOT NULL AND timestamp_key NOT IN (SELECT timestamp_key FROM dim_timestamp))
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""

DUPLICATE_KEY_VALUES = STAR_CTES + """
SELECT 'dim_coin' AS model, 'coin_key' AS column_name, coin_key AS value, count(*) AS occurrences FROM dim_coin WHERE coin_key IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'dim_timestamp', 'timestamp_key', timestamp_key, count(*) FROM dim_timestamp WHERE timestamp_key IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'fact_price_snapshots', 'snapshot_id', snapshot_id, count(*) FROM price_projection WHERE snapshot_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL SELECT 'fact_sentiment', 'sentiment_id', sentiment_id, count(*) FROM sentiment_projection WHERE sentiment_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
"""

ORPHAN_FACT_ROWS = STAR_CTES + """
SELECT 'fact_price_snapshots' AS model, 'coin_key' AS relationship, snapshot_id AS row_id, coin_key AS key_value
FROM price_projection WHERE coin_key IS NOT NULL AND coin_key NOT IN (SELECT coin_key FROM dim_coin)
UNION ALL SELECT 'fact_price_snapshots', 'timestamp_key', snapshot_id, timestamp_key
FROM price_projection WHERE timestamp_key IS NOT NULL AND timestamp_key NOT IN (SELECT timestamp_key FROM dim_timestamp)
UNION ALL SELECT 'fact_sentiment', 'timestamp_key', sentiment_id, timestamp_key
FROM sentiment_projection WHERE timestamp_key IS NOT NULL AND timestamp_key NOT IN (SELECT timestamp_key FROM dim_timestamp)
"""

SCORE_RANGE_CHECK = STAR_CTES + "SELECT * FROM stg_sentiment WHERE value < 0 OR value > 100"

STAGING_DUPLICATES = """
WITH d AS (SELECT *, count(*) AS copies FROM stg_prices_raw GROUP BY ALL),
per AS (SELECT fetch_timestamp, sum(copies) AS rows, count(*) AS distinct_rows FROM d GROUP BY 1),
conf AS (SELECT fetch_timestamp, count(*) AS c FROM (SELECT fetch_timestamp, coin_id FROM d WHERE coin_id IS NOT NULL
         GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT timezone('UTC', p.fetch_timestamp) AS fetch_timestamp, CAST(p.rows AS BIGINT) AS rows, p.distinct_rows,
       CAST(p.rows - p.distinct_rows AS BIGINT) AS extra_copies, coalesce(c.c, 0) AS conflicting_coins
FROM per p LEFT JOIN conf c USING (fetch_timestamp)
WHERE p.rows > p.distinct_rows OR coalesce(c.c, 0) > 0
"""

FEED_CLOCK_SKEW = STAR_CTES + """, s AS (SELECT DISTINCT timezone('UTC', fetch_timestamp) AS sentiment_fetch FROM stg_sentiment_raw),
p AS (SELECT DISTINCT fetch_timestamp AS pf FROM stg_prices)
SELECT sentiment_fetch, (SELECT max(pf) FROM p WHERE pf <= sentiment_fetch) AS price_fetch,
  (epoch_us(sentiment_fetch) - epoch_us((SELECT max(pf) FROM p WHERE pf <= sentiment_fetch))) / 1e6 AS gap_s,
  EXISTS (SELECT 1 FROM p WHERE date_trunc('second', pf) = date_trunc('second', sentiment_fetch)) AS same_second
FROM s
"""

COIN_ATTRIBUTE_VARIANTS = STAR_CTES + """
SELECT coin_id, symbol, name, min(fetch_timestamp) AS first_seen, max(fetch_timestamp) AS last_seen, count(*) AS rows,
       count(*) OVER (PARTITION BY coin_id) AS n_variants
FROM stg_prices WHERE coin_id IS NOT NULL GROUP BY coin_id, symbol, name
"""

SECOND_COLLISIONS = STAR_CTES + """
SELECT strftime(ts, '%Y%m%d%H%M%S') AS timestamp_key, count(DISTINCT ts) AS instants, min(ts) AS first_instant,
       max(ts) AS last_instant
FROM instants WHERE ts IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ts) >= 2
"""

SENTIMENT_READINGS = STAR_CTES + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY fetch_timestamp DESC, value DESC NULLS LAST,
         value_classification DESC NULLS LAST) AS rn FROM stg_sentiment)
SELECT "timestamp", count(*) AS fetches, min(fetch_timestamp) AS first_fetch, max(fetch_timestamp) AS last_fetch,
  max(CASE WHEN rn = 1 THEN value END) AS value, max(CASE WHEN rn = 1 THEN value_classification END) AS value_classification,
  count(DISTINCT value) AS n_values
FROM ranked GROUP BY 1
"""

# Every report with reference SQL, by report name.
REPORT_SQL = {
    "stg_prices": STG_PRICES,
    "stg_sentiment": STG_SENTIMENT,
    "dim_coin": DIM_COIN,
    "dim_timestamp": DIM_TIMESTAMP,
    "fact_price_snapshots": FACT_PRICE_SNAPSHOTS,
    "fact_sentiment": FACT_SENTIMENT,
    "high_water_filter": HIGH_WATER_FILTER,
    "latest_per_coin": LATEST_PER_COIN,
    "latest_snapshot": LATEST_SNAPSHOT,
    "top_coins_by_market_cap": TOP_COINS_BY_MARKET_CAP,
    "price_trends": PRICE_TRENDS,
    "series_by_coin": SERIES_BY_COIN,
    "sentiment_vs_price": SENTIMENT_VS_PRICE,
    "insight_summary": INSIGHT_SUMMARY,
    "market_dominance": MARKET_DOMINANCE,
    "volatility_ranking": VOLATILITY_RANKING,
    "hourly_patterns": HOURLY_PATTERNS,
    "feed_health_daily": FEED_HEALTH_DAILY,
    "sentiment_asof_price": SENTIMENT_ASOF_PRICE,
    "sentiment_price_corr": SENTIMENT_PRICE_CORR,
    "movement_alerts": MOVEMENT_ALERTS,
    "coin_return_series": COIN_RETURN_SERIES,
    "rank_stability": RANK_STABILITY,
    "price_spike_anomalies": PRICE_SPIKE_ANOMALIES,
    "multi_window_compare": MULTI_WINDOW_COMPARE,
    "dim_coin_scd2": DIM_COIN_SCD2,
    "snapshot_star_join": SNAPSHOT_STAR_JOIN,
    "quality_report": QUALITY_REPORT,
    "duplicate_key_values": DUPLICATE_KEY_VALUES,
    "orphan_fact_rows": ORPHAN_FACT_ROWS,
    "score_range_check": SCORE_RANGE_CHECK,
    "staging_duplicates": STAGING_DUPLICATES,
    "feed_clock_skew": FEED_CLOCK_SKEW,
    "coin_attribute_variants": COIN_ATTRIBUTE_VARIANTS,
    "second_collisions": SECOND_COLLISIONS,
    "sentiment_readings": SENTIMENT_READINGS,
}
