-- Reference result of the quote_bars query, in DuckDB SQL over the raw input tables.
WITH quotes AS (
  SELECT symbol, session_date, tod, CAST(session_date AS TIMESTAMP) + to_microseconds(tod) AS time,
         seq, bid_price, bid_size, ask_price, ask_size
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{1,6}')
              THEN CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
                   + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10), 6, '0') AS BIGINT) END AS tod FROM tick_quotes) raw),
qagg AS (
  SELECT symbol, session_date, tod // 300000000 AS k,
         last(bid_price ORDER BY time, seq) FILTER (WHERE bid_price IS NOT NULL) AS bid_price,
         last(bid_size ORDER BY time, seq) FILTER (WHERE bid_size IS NOT NULL) AS bid_size,
         last(ask_price ORDER BY time, seq) FILTER (WHERE ask_price IS NOT NULL) AS ask_price,
         last(ask_size ORDER BY time, seq) FILTER (WHERE ask_size IS NOT NULL) AS ask_size,
         count(bid_price) AS n_quo
  FROM quotes WHERE tod IS NOT NULL GROUP BY 1, 2, 3),
qgrid AS (
  SELECT symbol, session_date, unnest(generate_series(lo, hi)) AS k
  FROM (SELECT symbol, session_date, min(k) AS lo, max(k) AS hi FROM qagg GROUP BY 1, 2) span),
qbars AS (
  SELECT symbol, session_date, CAST(session_date AS TIMESTAMP) + to_microseconds((k + 1) * 300000000) AS bar,
         a.bid_price, a.bid_size, a.ask_price, a.ask_size, coalesce(a.n_quo, 0) AS n_quo
  FROM qgrid g LEFT JOIN qagg a USING (symbol, session_date, k))
SELECT symbol, session_date, bar, bid_price, bid_size, ask_price, ask_size, n_quo FROM qbars
