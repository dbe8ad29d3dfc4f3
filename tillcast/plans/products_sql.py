"""DuckDB SQL query for product features."""

from tillcast.plans.scopes_sql import COSTED_STORE_LINES, JOIN_STORE

PRODUCT_FEATURES = f"""
WITH sold AS (
    SELECT idproduct, category,
           coalesce(sum(unitssold), 0)::BIGINT AS total_units,
           count(DISTINCT (idstore, receipt)) FILTER (receipt IS NOT NULL) AS total_receipts,
           coalesce(sum(unitssold * priceeur), 0)::DOUBLE AS total_revenue,
           coalesce(sum(unitssold * (priceeur - costeur)), 0)::DOUBLE AS total_profit,
           count(DISTINCT idstore) AS n_stores_sold,
           count(DISTINCT fulldate) AS active_days
    FROM {COSTED_STORE_LINES}
    GROUP BY ALL
), held AS (
    SELECT idproduct, sum(stockonhand) AS stock FROM factinventory {JOIN_STORE} GROUP BY ALL
)
SELECT idproduct AS product_id, category, total_units, total_receipts, total_revenue, total_profit,
       coalesce(100 * total_profit / nullif(total_revenue, 0), 0) AS profit_margin,
       coalesce(total_units / nullif(active_days, 0), 0) AS units_per_day,
       n_stores_sold, active_days, coalesce(stock, 0)::BIGINT AS total_stock
FROM sold LEFT JOIN held USING (idproduct)
"""
