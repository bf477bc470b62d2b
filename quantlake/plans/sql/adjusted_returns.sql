-- Reference result of the adjusted_returns query, in DuckDB SQL over the raw input tables.
WITH panel AS (
  SELECT p.ts_code, CAST(try_strptime(CAST(p.trade_date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date, c.fut_code,
         CAST(try_strptime(CAST(c.list_date AS VARCHAR), '%Y%m%d') AS DATE) AS list_date, CAST(try_strptime(CAST(c.delist_date AS VARCHAR), '%Y%m%d') AS DATE) AS delist_date,
         p.open, p.high, p.low, p.close, p.settle, p.vol, p.oi
  FROM (SELECT DISTINCT * FROM fut_prices) p JOIN fut_contracts c ON p.ts_code = c.ts_code),
front_e AS (
  SELECT fut_code, trade_date,
         first(ts_code ORDER BY delist_date NULLS LAST, ts_code) AS ts_code,
         first(delist_date ORDER BY delist_date NULLS LAST, ts_code) AS delist_date,
         first(close ORDER BY delist_date NULLS LAST, ts_code) AS close,
         CAST(datediff('day', trade_date, first(delist_date ORDER BY delist_date NULLS LAST, ts_code)) AS INTEGER) AS gap_days
  FROM panel GROUP BY 1, 2),
stats_e AS (
  SELECT fut_code, avg(gap_days) AS m, stddev_samp(gap_days) AS sd FROM front_e GROUP BY 1),
scored_e AS (
  SELECT f.*, abs(f.gap_days - s.m) / NULLIF(s.sd, 0) AS zscore
  FROM front_e f JOIN stats_e s ON f.fut_code = s.fut_code),
anchor_e AS (
  SELECT fut_code, trade_date, ts_code AS c1_code, month(delist_date) AS c1_month FROM scored_e WHERE zscore <= 1.5),
offsets_e AS (
  SELECT p.*, a.c1_code, ((month(p.delist_date) - a.c1_month) % 12 + 12) % 12 AS off
  FROM panel p JOIN anchor_e a ON p.fut_code = a.fut_code AND p.trade_date = a.trade_date),
labelled_e AS (
  SELECT *, CASE WHEN ts_code = c1_code THEN 'c1'
                 WHEN off BETWEEN 1 AND 2 THEN 'c' || CAST(off + 1 AS VARCHAR) END AS series
  FROM offsets_e),
ranked_e AS (
  SELECT fut_code, trade_date, series,
         first(ts_code ORDER BY delist_date, ts_code) AS ts_code,
         first(delist_date ORDER BY delist_date, ts_code) AS delist_date,
         first(close ORDER BY delist_date, ts_code) AS close
  FROM labelled_e WHERE series IS NOT NULL GROUP BY 1, 2, 3),
dates_e AS (SELECT DISTINCT fut_code, trade_date FROM ranked_e),
labels_e AS (SELECT DISTINCT fut_code, series FROM ranked_e),
cells_e AS (
  SELECT g.fut_code, g.trade_date, g.series, r.ts_code, r.close
  FROM (SELECT d.fut_code, d.trade_date, l.series FROM dates_e d JOIN labels_e l ON d.fut_code = l.fut_code) g
  LEFT JOIN ranked_e r ON g.fut_code = r.fut_code AND g.trade_date = r.trade_date AND g.series = r.series),
series_panel_e AS (
  SELECT fut_code, trade_date, series,
         last_value(ts_code IGNORE NULLS) OVER w AS ts_code,
         last_value(close IGNORE NULLS) OVER w AS px
  FROM cells_e
  WINDOW w AS (PARTITION BY fut_code, series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
flags_e AS (
  SELECT *, coalesce(ts_code <> lag(ts_code) OVER (PARTITION BY fut_code, series ORDER BY trade_date), true) AS is_roll,
         lag(px) OVER (PARTITION BY fut_code, series ORDER BY trade_date) AS prev_px
  FROM series_panel_e),
rolls_e AS (
  SELECT *, coalesce(lead(is_roll) OVER (PARTITION BY fut_code, series ORDER BY trade_date), false) AS is_pre_roll
  FROM flags_e),
ratios_e AS (
  SELECT *, CASE WHEN is_pre_roll AND px IS NOT NULL AND prev_px IS NOT NULL AND prev_px <> 0
                 THEN px / prev_px END AS ratio
  FROM rolls_e),
adjusted_e AS (
  SELECT *, coalesce(product(ratio) OVER (PARTITION BY fut_code, series ORDER BY trade_date
                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM ratios_e),
cont_e AS (SELECT fut_code, series, trade_date, ts_code, px, px * factor AS px_adj, is_roll FROM adjusted_e),
oi_rows_a AS (SELECT * FROM panel WHERE oi IS NOT NULL),
pick1_a AS (
  SELECT fut_code, trade_date,
         first(ts_code ORDER BY oi DESC, delist_date, ts_code) AS ts_code,
         first(delist_date ORDER BY oi DESC, delist_date, ts_code) AS floor1
  FROM oi_rows_a GROUP BY 1, 2),
pick2_a AS (
  SELECT r.fut_code, r.trade_date,
         first(r.ts_code ORDER BY r.oi DESC, r.delist_date, r.ts_code) AS ts_code,
         first(r.delist_date ORDER BY r.oi DESC, r.delist_date, r.ts_code) AS floor2
  FROM oi_rows_a r JOIN pick1_a p ON r.fut_code = p.fut_code AND r.trade_date = p.trade_date
  WHERE r.ts_code <> p.ts_code AND r.delist_date >= p.floor1
  GROUP BY 1, 2),
pick3_a AS (
  SELECT r.fut_code, r.trade_date,
         first(r.ts_code ORDER BY r.oi DESC, r.delist_date, r.ts_code) AS ts_code
  FROM oi_rows_a r
  JOIN pick1_a p ON r.fut_code = p.fut_code AND r.trade_date = p.trade_date
  JOIN pick2_a q ON r.fut_code = q.fut_code AND r.trade_date = q.trade_date
  WHERE r.ts_code <> p.ts_code AND r.ts_code <> q.ts_code AND r.delist_date >= q.floor2
  GROUP BY 1, 2),
picks_a AS (
  SELECT fut_code, trade_date, 'v1' AS series, ts_code FROM pick1_a
  UNION ALL SELECT fut_code, trade_date, 'v2', ts_code FROM pick2_a
  UNION ALL SELECT fut_code, trade_date, 'v3', ts_code FROM pick3_a),
ranked_a AS (
  SELECT k.fut_code, k.trade_date, k.series, k.ts_code, r.delist_date, r.close, r.oi
  FROM picks_a k JOIN oi_rows_a r ON k.fut_code = r.fut_code AND k.trade_date = r.trade_date AND k.ts_code = r.ts_code),
dates_a AS (SELECT DISTINCT fut_code, trade_date FROM ranked_a),
labels_a AS (SELECT DISTINCT fut_code, series FROM ranked_a),
cells_a AS (
  SELECT g.fut_code, g.trade_date, g.series, r.ts_code, r.close
  FROM (SELECT d.fut_code, d.trade_date, l.series FROM dates_a d JOIN labels_a l ON d.fut_code = l.fut_code) g
  LEFT JOIN ranked_a r ON g.fut_code = r.fut_code AND g.trade_date = r.trade_date AND g.series = r.series),
series_panel_a AS (
  SELECT fut_code, trade_date, series,
         last_value(ts_code IGNORE NULLS) OVER w AS ts_code,
         last_value(close IGNORE NULLS) OVER w AS px
  FROM cells_a
  WINDOW w AS (PARTITION BY fut_code, series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
flags_a AS (
  SELECT *, coalesce(ts_code <> lag(ts_code) OVER (PARTITION BY fut_code, series ORDER BY trade_date), true) AS is_roll,
         lag(px) OVER (PARTITION BY fut_code, series ORDER BY trade_date) AS prev_px
  FROM series_panel_a),
rolls_a AS (
  SELECT *, coalesce(lead(is_roll) OVER (PARTITION BY fut_code, series ORDER BY trade_date), false) AS is_pre_roll
  FROM flags_a),
ratios_a AS (
  SELECT *, CASE WHEN is_pre_roll AND px IS NOT NULL AND prev_px IS NOT NULL AND prev_px <> 0
                 THEN px / prev_px END AS ratio
  FROM rolls_a),
adjusted_a AS (
  SELECT *, coalesce(product(ratio) OVER (PARTITION BY fut_code, series ORDER BY trade_date
                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM ratios_a),
cont_a AS (SELECT fut_code, series, trade_date, ts_code, px, px * factor AS px_adj, is_roll FROM adjusted_a),
both_kinds AS (
  SELECT 'expiry' AS method, fut_code, series, trade_date, ts_code, px, px_adj, is_roll FROM cont_e
  UNION ALL
  SELECT 'activity' AS method, fut_code, series, trade_date, ts_code, px, px_adj, is_roll FROM cont_a)
SELECT method, fut_code, series, trade_date, px_adj,
       px_adj / NULLIF(lag(px_adj) OVER w, 0) - 1 AS ret,
       px / NULLIF(lag(px) OVER w, 0) - 1 AS raw_ret
FROM both_kinds
WINDOW w AS (PARTITION BY method, fut_code, series ORDER BY trade_date)
