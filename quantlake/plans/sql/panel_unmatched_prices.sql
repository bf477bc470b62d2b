-- Reference result of the panel_unmatched_prices query, in DuckDB SQL over the raw input tables.
SELECT ts_code, count(*) AS n_rows, count(DISTINCT trade_date) AS n_dates,
       min(CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE)) AS first_date, max(CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE)) AS last_date
FROM fut_prices WHERE ts_code NOT IN (SELECT ts_code FROM fut_contracts)
GROUP BY 1
