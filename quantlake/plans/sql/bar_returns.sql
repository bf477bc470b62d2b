-- Reference result of the bar_returns query, in DuckDB SQL over the raw input tables.
WITH trades AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, price, volume, cond
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_trades) raw),
tagg AS (
  SELECT symbol, session_date, tod // 300000000 AS k,
         first(price ORDER BY time, seq) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY time, seq) FILTER (WHERE price IS NOT NULL) AS close,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
         CASE WHEN count(price * volume) = count(*)
              THEN sum(price * volume) / NULLIF(CAST(sum(volume) AS DOUBLE), 0) END AS vwap,
         avg(price) AS twap, count(price) AS n_trd
  FROM trades WHERE tod IS NOT NULL GROUP BY 1, 2, 3),
tgrid AS (
  SELECT symbol, session_date, unnest(generate_series(lo, hi)) AS k
  FROM (SELECT symbol, session_date, min(k) AS lo, max(k) AS hi FROM tagg GROUP BY 1, 2) span),
tbars AS (
  SELECT symbol, session_date, CAST(session_date AS TIMESTAMP) + to_microseconds((k + 1) * 300000000) AS bar,
         a.open, a.high, a.low, a.close, coalesce(a.volume, 0) AS volume, a.vwap, a.twap,
         coalesce(a.n_trd, 0) AS n_trd
  FROM tgrid g LEFT JOIN tagg a USING (symbol, session_date, k)),
priced AS (SELECT symbol, session_date, bar, close FROM tbars WHERE close IS NOT NULL)
SELECT symbol, session_date, bar, close,
       lag(close) OVER (PARTITION BY symbol, session_date ORDER BY bar) AS prev_close,
       close / NULLIF(lag(close) OVER (PARTITION BY symbol, session_date ORDER BY bar), 0) - 1 AS ret
FROM priced
