-- Reference result of the contract_activity_summary query, in DuckDB SQL over the raw input tables.
WITH panel AS (
  SELECT p.ts_code, CAST(try_strptime(CAST(p.trade_date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date, c.fut_code,
         CAST(try_strptime(CAST(c.list_date AS VARCHAR), '%Y%m%d') AS DATE) AS list_date, CAST(try_strptime(CAST(c.delist_date AS VARCHAR), '%Y%m%d') AS DATE) AS delist_date,
         p.open, p.high, p.low, p.close, p.settle, p.vol, p.oi
  FROM (SELECT DISTINCT * FROM fut_prices) p JOIN fut_contracts c ON p.ts_code = c.ts_code)
SELECT ts_code, any_value(fut_code) AS fut_code, any_value(delist_date) AS delist_date,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT trade_date) AS n_days,
       max(oi) AS max_oi, CAST(sum(vol) AS BIGINT) AS total_vol
FROM panel GROUP BY 1
