"""DuckDB SQL queries for the intermittent demand forecast and stock cover."""

from tillcast.plans.scopes_sql import (
    CATEGORISED_LINES,
    DATED_LINES,
    JOIN_PRODUCT,
    JOIN_STORE,
)

INTERMITTENT_DEMAND_FORECAST = f"""
WITH aged AS (
    SELECT idstore, idproduct, fulldate, unitssold, max(fulldate) OVER () - fulldate AS age
    FROM {DATED_LINES}
    WHERE unitssold IS NOT NULL
), trading AS (
    SELECT *,
           least(max(age) OVER (PARTITION BY idstore), max(age) OVER (PARTITION BY idproduct)) since
    FROM aged
), sold AS (
    SELECT idstore AS store_id, idproduct AS product_id, max(fulldate) AS last_ds,
           sum(unitssold * pow(0.5, age / 90)) AS units, greatest(max(since), 29) AS oldest
    FROM trading {JOIN_STORE} {JOIN_PRODUCT}
    GROUP BY ALL
)
SELECT store_id, product_id, last_ds,
       units / list_sum([pow(0.5, age / 90) FOR age IN generate_series(0, oldest)]) AS daily_rate,
       90 * greatest(daily_rate, 0) AS units_next_90
FROM sold
"""

STOCK_COVER = f"""
WITH lines AS (
    SELECT idstore, idproduct, fulldate, unitssold FROM {CATEGORISED_LINES} {JOIN_STORE}
), sold AS (
    SELECT idstore, idproduct, sum(unitssold) AS units
    FROM lines
    WHERE fulldate > (SELECT max(fulldate) FROM lines) - 30
    GROUP BY ALL
), held AS (
    SELECT idstore, idproduct, sum(stockonhand) AS on_hand
    FROM factinventory {JOIN_STORE} {JOIN_PRODUCT}
    GROUP BY ALL
)
SELECT idstore AS store_id, idproduct AS product_id,
       coalesce(on_hand, 0)::BIGINT AS stock,
       coalesce(units, 0)::BIGINT AS recent_units,
       CASE WHEN units > 0 THEN 30 * greatest(stock, 0) / recent_units END AS cover_days
FROM sold FULL JOIN held USING (idstore, idproduct)
"""
