-- Reference result of the session_bars query, in DuckDB SQL over the raw input tables.
WITH trades AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, price, volume, cond
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_trades) raw)
SELECT symbol, session_date,
       first(price ORDER BY time, seq) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY time, seq) FILTER (WHERE price IS NOT NULL) AS close,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CASE WHEN count(price * volume) = count(*)
            THEN sum(price * volume) / NULLIF(CAST(sum(volume) AS DOUBLE), 0) END AS vwap,
       avg(price) AS twap, count(price) AS n_trd
FROM trades GROUP BY 1, 2
