-- Reference result of the drop_expiry_outliers query, in DuckDB SQL over the raw input tables.
WITH panel AS (
  SELECT p.ts_code, CAST(try_strptime(CAST(p.trade_date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date, c.fut_code,
         CAST(try_strptime(CAST(c.list_date AS VARCHAR), '%Y%m%d') AS DATE) AS list_date, CAST(try_strptime(CAST(c.delist_date AS VARCHAR), '%Y%m%d') AS DATE) AS delist_date,
         p.open, p.high, p.low, p.close, p.settle, p.vol, p.oi
  FROM (SELECT DISTINCT * FROM fut_prices) p JOIN fut_contracts c ON p.ts_code = c.ts_code),
front AS (
  SELECT fut_code, trade_date,
         first(ts_code ORDER BY delist_date NULLS LAST, ts_code) AS ts_code,
         first(delist_date ORDER BY delist_date NULLS LAST, ts_code) AS delist_date,
         first(close ORDER BY delist_date NULLS LAST, ts_code) AS close,
         CAST(datediff('day', trade_date, first(delist_date ORDER BY delist_date NULLS LAST, ts_code)) AS INTEGER) AS gap_days
  FROM panel GROUP BY 1, 2),
stats AS (
  SELECT fut_code, avg(gap_days) AS m, stddev_samp(gap_days) AS sd FROM front GROUP BY 1),
scored AS (
  SELECT f.*, abs(f.gap_days - s.m) / NULLIF(s.sd, 0) AS zscore
  FROM front f JOIN stats s ON f.fut_code = s.fut_code)
SELECT fut_code, trade_date, ts_code, gap_days, zscore FROM scored WHERE zscore <= 1.5
