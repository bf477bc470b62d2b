-- Reference result of the merge_tape query, in DuckDB SQL over the raw input tables.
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
  SELECT symbol, session_date, time, 'trade' AS type, 1 AS kind, seq, price, volume,
         CAST(NULL AS DOUBLE) AS bid_price, CAST(NULL AS BIGINT) AS bid_size,
         CAST(NULL AS DOUBLE) AS ask_price, CAST(NULL AS BIGINT) AS ask_size
  FROM trades
  UNION ALL
  SELECT symbol, session_date, time, 'quote', 0, seq, NULL, NULL, bid_price, bid_size, ask_price, ask_size
  FROM quotes)
SELECT symbol, session_date,
       CAST(row_number() OVER (PARTITION BY symbol, session_date ORDER BY time NULLS FIRST, kind, seq) AS BIGINT) AS pos,
       time, type, seq, price, volume, bid_price, bid_size, ask_price, ask_size
FROM tape
