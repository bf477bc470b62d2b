-- Reference result of the top_symbols_by_volume query, in DuckDB SQL over the raw input tables.
WITH totals AS (
  SELECT session_date, symbol, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS n_trades
  FROM tick_trades GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY session_date ORDER BY volume DESC, symbol ASC) AS INTEGER) AS rank
  FROM totals)
SELECT session_date, rank, symbol, volume, n_trades FROM ranked WHERE rank <= 10
