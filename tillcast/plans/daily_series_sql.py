"""DuckDB reference queries for the daily series and their date coverage reports."""

from tillcast.plans.scopes_sql import (
    CATEGORISED_LINES,
    DATED_LINES,
    PRICED_LINES,
    JOIN_STORE,
)

DAILY_SALES = f"""
SELECT fulldate AS ds, sum(unitssold)::BIGINT AS units_sold,
       sum(unitssold * priceeur)::DOUBLE AS revenue
FROM {PRICED_LINES}
GROUP BY ALL
"""

DAILY_CATEGORY_UNITS = f"""
SELECT fulldate AS ds, category, sum(unitssold)::BIGINT AS units_sold
FROM {CATEGORISED_LINES}
GROUP BY ALL
"""

DAILY_UNITS = f"SELECT fulldate AS ds, sum(unitssold)::BIGINT AS y FROM {DATED_LINES} GROUP BY ALL"

DAILY_STORE_UNITS = f"""
SELECT idstore AS store_id, fulldate AS ds, sum(unitssold)::BIGINT AS y
FROM {DATED_LINES} {JOIN_STORE}
GROUP BY ALL
"""

METRIC_SERIES = f"""
WITH daily AS ({DAILY_SALES})
SELECT 'units' AS metric, ds, units_sold::DOUBLE AS y FROM daily
UNION ALL
SELECT 'revenue', ds, revenue FROM daily
"""

HISTORY_SPAN = f"""
SELECT count(*) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds FROM ({DAILY_SALES})
"""

CATEGORY_LIST = f"""
SELECT category, (row_number() OVER (ORDER BY category))::INTEGER AS position
FROM (SELECT DISTINCT category FROM {CATEGORISED_LINES} WHERE category IS NOT NULL)
"""

HOLDOUT_SPLIT = f"""
SELECT ds, y, if(row_number() OVER (ORDER BY ds DESC) <= 30, 'test', 'train') AS split
FROM ({DAILY_UNITS})
"""

FUTURE_CALENDAR = f"""
WITH observed AS (
    FROM ({DAILY_CATEGORY_UNITS}) WHERE category IS NOT NULL AND units_sold IS NOT NULL
)
SELECT category, ds, false AS is_future FROM observed
UNION ALL
SELECT category, last_ds + unnest(generate_series(1, 90))::INTEGER, true
FROM (SELECT category, max(ds) AS last_ds FROM observed GROUP BY ALL)
"""

STORE_SERIES_GAPS = f"""
SELECT store_id, previous + 1 AS gap_start, ds - 1 AS gap_end,
       (ds - previous - 1)::INTEGER AS n_days
FROM (
    SELECT *, lag(ds) OVER (PARTITION BY store_id ORDER BY ds) AS previous
    FROM ({DAILY_STORE_UNITS})
)
WHERE ds - previous > 7
"""
