-- Reference result of the load_quote_ticks query, in DuckDB SQL over the raw input tables.
WITH quotes AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, bid_price, bid_size, ask_price, ask_size
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_quotes) raw)
SELECT symbol, session_date, time, seq, bid_price, bid_size, ask_price, ask_size FROM quotes
