-- Reference result of the back_adjust query, in DuckDB SQL over the raw input tables.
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
  FROM front f JOIN stats s ON f.fut_code = s.fut_code),
anchor AS (
  SELECT fut_code, trade_date, ts_code AS c1_code, month(delist_date) AS c1_month FROM scored WHERE zscore <= 1.5),
offsets AS (
  SELECT p.*, a.c1_code, ((month(p.delist_date) - a.c1_month) % 12 + 12) % 12 AS off
  FROM panel p JOIN anchor a ON p.fut_code = a.fut_code AND p.trade_date = a.trade_date),
labelled AS (
  SELECT *, CASE WHEN ts_code = c1_code THEN 'c1'
                 WHEN off BETWEEN 1 AND 2 THEN 'c' || CAST(off + 1 AS VARCHAR) END AS series
  FROM offsets),
ranked AS (
  SELECT fut_code, trade_date, series,
         first(ts_code ORDER BY delist_date, ts_code) AS ts_code,
         first(delist_date ORDER BY delist_date, ts_code) AS delist_date,
         first(close ORDER BY delist_date, ts_code) AS close
  FROM labelled WHERE series IS NOT NULL GROUP BY 1, 2, 3),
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
SELECT fut_code, trade_date, series, ts_code, px, is_roll, ratio, factor, px * factor AS px_adj FROM adjusted
