-- Reference result of the classify_trades query, in DuckDB SQL over the raw input tables.
WITH trades AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, price, volume, cond
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_trades) raw),
quotes AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, bid_price, bid_size, ask_price, ask_size
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_quotes) raw),
tape AS (
  SELECT symbol, session_date, tod, time, 1 AS kind, seq, price, volume,
         CAST(NULL AS DOUBLE) AS bid_price, CAST(NULL AS DOUBLE) AS ask_price, true AS is_trade
  FROM trades
  UNION ALL
  SELECT symbol, session_date, tod, time, 0, seq, NULL, NULL, bid_price, ask_price, false
  FROM quotes),
seen AS (
  SELECT *,
         last_value(bid_price IGNORE NULLS) OVER w AS bid,
         last_value(ask_price IGNORE NULLS) OVER w AS ask
  FROM tape
  WINDOW w AS (PARTITION BY symbol, session_date, tod // 300000000 ORDER BY time NULLS FIRST, kind, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
classified AS (
  SELECT symbol, session_date, time, seq, price, volume, CAST(session_date AS TIMESTAMP) + to_microseconds((tod // 300000000 + 1) * 300000000) AS bar,
         bid, ask, (bid + ask) / 2 AS mid,
         CASE WHEN price < (bid + ask) / 2 THEN 'sell'
              WHEN price >= (bid + ask) / 2 THEN 'buy'
              ELSE 'unknown' END AS direction
  FROM seen WHERE is_trade)
SELECT symbol, session_date, time, seq, price, volume, bar, bid, ask, mid, direction FROM classified
