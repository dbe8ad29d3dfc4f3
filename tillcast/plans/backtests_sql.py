"""DuckDB reference query for the weekday baseline backtest."""

from tillcast.plans.daily_series_sql import DAILY_STORE_UNITS

WEEKDAY_BASELINE_BACKTEST = f"""
WITH days AS (
    SELECT *, isodow(ds) AS weekday,
           row_number() OVER (PARTITION BY store_id ORDER BY ds DESC) <= 30 AS held_out
    FROM ({DAILY_STORE_UNITS})
), baseline AS (
    SELECT store_id, weekday, avg(y) AS yhat,
           min(y)::DOUBLE AS yhat_lower, max(y)::DOUBLE AS yhat_upper
    FROM days
    WHERE NOT held_out
    GROUP BY ALL
)
SELECT store_id, ds, y, yhat, yhat_lower, yhat_upper, y - yhat AS error,
       abs(y - yhat) AS abs_error, 100 * abs(y - yhat) / nullif(y, 0) AS pct_error
FROM days LEFT JOIN baseline USING (store_id, weekday)
WHERE held_out
"""
