-- Reference result of the continuous_by_activity query, in DuckDB SQL over the raw input tables.
WITH panel AS (
  SELECT p.ts_code, CAST(try_strptime(CAST(p.trade_date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date, c.fut_code,
         CAST(try_strptime(CAST(c.list_date AS VARCHAR), '%Y%m%d') AS DATE) AS list_date, CAST(try_strptime(CAST(c.delist_date AS VARCHAR), '%Y%m%d') AS DATE) AS delist_date,
         p.open, p.high, p.low, p.close, p.settle, p.vol, p.oi
  FROM (SELECT DISTINCT * FROM fut_prices) p JOIN fut_contracts c ON p.ts_code = c.ts_code),
oi_rows AS (SELECT * FROM panel WHERE oi IS NOT NULL),
pick1 AS (
  SELECT fut_code, trade_date,
         first(ts_code ORDER BY oi DESC, delist_date, ts_code) AS ts_code,
         first(delist_date ORDER BY oi DESC, delist_date, ts_code) AS floor1
  FROM oi_rows GROUP BY 1, 2),
pick2 AS (
  SELECT r.fut_code, r.trade_date,
         first(r.ts_code ORDER BY r.oi DESC, r.delist_date, r.ts_code) AS ts_code,
         first(r.delist_date ORDER BY r.oi DESC, r.delist_date, r.ts_code) AS floor2
  FROM oi_rows r JOIN pick1 p ON r.fut_code = p.fut_code AND r.trade_date = p.trade_date
  WHERE r.ts_code <> p.ts_code AND r.delist_date >= p.floor1
  GROUP BY 1, 2),
pick3 AS (
  SELECT r.fut_code, r.trade_date,
         first(r.ts_code ORDER BY r.oi DESC, r.delist_date, r.ts_code) AS ts_code
  FROM oi_rows r
  JOIN pick1 p ON r.fut_code = p.fut_code AND r.trade_date = p.trade_date
  JOIN pick2 q ON r.fut_code = q.fut_code AND r.trade_date = q.trade_date
  WHERE r.ts_code <> p.ts_code AND r.ts_code <> q.ts_code AND r.delist_date >= q.floor2
  GROUP BY 1, 2),
picks AS (
  SELECT fut_code, trade_date, 'v1' AS series, ts_code FROM pick1
  UNION ALL SELECT fut_code, trade_date, 'v2', ts_code FROM pick2
  UNION ALL SELECT fut_code, trade_date, 'v3', ts_code FROM pick3),
ranked AS (
  SELECT k.fut_code, k.trade_date, k.series, k.ts_code, r.delist_date, r.close, r.oi
  FROM picks k JOIN oi_rows r ON k.fut_code = r.fut_code AND k.trade_date = r.trade_date AND k.ts_code = r.ts_code),
dates AS (SELECT DISTINCT fut_code, trade_date FROM ranked),
labels AS (SELECT DISTINCT fut_code, series FROM ranked),
cells AS (
  SELECT g.fut_code, g.trade_date, g.series, r.ts_code, r.close
  FROM (SELECT d.fut_code, d.trade_date, l.series FROM dates d JOIN labels l ON d.fut_code = l.fut_code) g
  LEFT JOIN ranked r ON g.fut_code = r.fut_code AND g.trade_date = r.trade_date AND g.series = r.series),
series_panel AS (
  SELECT fut_code, trade_date, series,
         last_value(ts_code IGNORE NULLS) OVER w AS ts_code,
         last_value(close IGNORE NULLS) OVER w AS px
  FROM cells
  WINDOW w AS (PARTITION BY fut_code, series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
flags AS (
  SELECT *, coalesce(ts_code <> lag(ts_code) OVER (PARTITION BY fut_code, series ORDER BY trade_date), true) AS is_roll,
         lag(px) OVER (PARTITION BY fut_code, series ORDER BY trade_date) AS prev_px
  FROM series_panel),
rolls AS (
  SELECT *, coalesce(lead(is_roll) OVER (PARTITION BY fut_code, series ORDER BY trade_date), false) AS is_pre_roll
  FROM flags),
ratios AS (
  SELECT *, CASE WHEN is_pre_roll AND px IS NOT NULL AND prev_px IS NOT NULL AND prev_px <> 0
                 THEN px / prev_px END AS ratio
  FROM rolls),
adjusted AS (
  SELECT *, coalesce(product(ratio) OVER (PARTITION BY fut_code, series ORDER BY trade_date
                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM ratios),
cont AS (SELECT fut_code, series, trade_date, ts_code, px, px * factor AS px_adj, is_roll FROM adjusted)
SELECT fut_code, series, trade_date, ts_code, px, px_adj, is_roll FROM cont
