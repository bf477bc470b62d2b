-- Reference result of the open_interest_share query, in DuckDB SQL over the raw input tables.
WITH panel AS (
  SELECT p.ts_code, CAST(try_strptime(CAST(p.trade_date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date, c.fut_code,
         CAST(try_strptime(CAST(c.list_date AS VARCHAR), '%Y%m%d') AS DATE) AS list_date, CAST(try_strptime(CAST(c.delist_date AS VARCHAR), '%Y%m%d') AS DATE) AS delist_date,
         p.open, p.high, p.low, p.close, p.settle, p.vol, p.oi
  FROM (SELECT DISTINCT * FROM fut_prices) p JOIN fut_contracts c ON p.ts_code = c.ts_code)
SELECT fut_code, trade_date, count(*) AS n_contracts, CAST(sum(oi) AS BIGINT) AS total_oi,
       first(ts_code ORDER BY oi DESC, delist_date, ts_code) FILTER (WHERE oi IS NOT NULL) AS top_code,
       max(oi) AS top_oi,
       CAST(max(oi) AS DOUBLE) / NULLIF(CAST(sum(oi) AS DOUBLE), 0) AS share
FROM panel GROUP BY 1, 2
