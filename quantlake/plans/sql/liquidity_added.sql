-- Reference result of the liquidity_added query, in DuckDB SQL over the raw input tables.
WITH quotes AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, bid_price, bid_size, ask_price, ask_size
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_quotes) raw),
sides AS (
  SELECT symbol, session_date, tod // 300000000 AS k, bid_price AS price, bid_size AS b, CAST(NULL AS BIGINT) AS a
  FROM quotes WHERE bid_price IS NOT NULL AND tod IS NOT NULL
  UNION ALL
  SELECT symbol, session_date, tod // 300000000, ask_price, NULL, ask_size
  FROM quotes WHERE ask_price IS NOT NULL AND tod IS NOT NULL),
added AS (
  SELECT symbol, session_date, CAST(session_date AS TIMESTAMP) + to_microseconds((k + 1) * 300000000) AS bar, price,
         CAST(coalesce(sum(b), 0) AS BIGINT) AS add_bid_size,
         CAST(coalesce(sum(a), 0) AS BIGINT) AS add_ask_size
  FROM sides GROUP BY symbol, session_date, k, price)
SELECT symbol, session_date, bar, price, add_bid_size, add_ask_size FROM added
