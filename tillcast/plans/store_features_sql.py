"""The store features in DuckDB SQL."""

from tillcast.plans.scopes_sql import COSTED_STORE_LINES, JOIN_PRODUCT, JOIN_STORE

STORE_SALES_FEATURES = f"""
SELECT idstore AS store_id, storename, city, country, location,
       count(*) AS total_rows,
       sum(unitssold)::BIGINT AS total_units,
       count(DISTINCT receipt) AS total_receipts,
       sum(unitssold * priceeur)::DOUBLE AS total_revenue,
       sum(unitssold * costeur)::DOUBLE AS total_cost,
       sum(unitssold * (priceeur - costeur))::DOUBLE AS total_profit,
       avg(unitssold) AS avg_units_per_line,
       count(DISTINCT category) AS n_categories_sold,
       count(DISTINCT idproduct) AS n_products_sold,
       count(DISTINCT fulldate) AS active_days
FROM {COSTED_STORE_LINES}
GROUP BY ALL
"""

STORE_RATIOS = f"""
SELECT store_id,
       total_units / nullif(total_receipts, 0) AS avg_basket_size,
       total_revenue / nullif(total_receipts, 0) AS avg_basket_value,
       100 * total_profit / nullif(total_revenue, 0) AS profit_margin,
       total_revenue / nullif(active_days, 0) AS revenue_per_day,
       total_units / nullif(active_days, 0) AS units_per_day
FROM ({STORE_SALES_FEATURES})
"""

STORE_INVENTORY_FEATURES = f"""
SELECT idstore AS store_id, sum(stockonhand)::BIGINT AS total_stock,
       count(DISTINCT idproduct) AS n_products_stocked
FROM factinventory {JOIN_STORE}
GROUP BY ALL
"""

STORE_CATEGORY_SHARE = f"""
SELECT *, (sum(cat_units) OVER store)::BIGINT AS store_total,
       cat_units / nullif(sum(cat_units) OVER store, 0) AS cat_share
FROM (
    SELECT idstore AS store_id, category, sum(unitssold)::BIGINT AS cat_units
    FROM factsales {JOIN_PRODUCT}
    WHERE idstore IS NOT NULL
    GROUP BY ALL
)
WINDOW store AS (PARTITION BY store_id)
"""

CATEGORY_SHARE_PIVOT = f"""
WITH shares AS (
    FROM ({STORE_CATEGORY_SHARE}) WHERE category IS NOT NULL AND cat_share IS NOT NULL
), cells AS (
    SELECT store_id, unnest((SELECT list(DISTINCT category) FROM shares)) AS category
    FROM (SELECT DISTINCT store_id FROM shares)
)
SELECT store_id, 'cat_share_' || category AS feature, coalesce(cat_share, 0) AS value
FROM cells LEFT JOIN shares USING (store_id, category)
"""

STORE_FEATURE_MATRIX = f"""
WITH sales AS ({STORE_SALES_FEATURES}),
pivoted AS ({CATEGORY_SHARE_PIVOT}),
measures AS (
    SELECT store_id,
           coalesce(COLUMNS(* EXCLUDE (store_id, storename, city, country, location)), 0)::DOUBLE
    FROM sales
    JOIN ({STORE_RATIOS}) USING (store_id)
    LEFT JOIN ({STORE_INVENTORY_FEATURES}) USING (store_id)
), share_cells AS (
    SELECT store_id, unnest((SELECT list(DISTINCT feature) FROM pivoted)) AS feature FROM sales
), listed AS (
    FROM measures UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (store_id))))
    UNION ALL
    SELECT store_id, feature, coalesce(value, 0)
    FROM share_cells LEFT JOIN pivoted USING (store_id, feature)
)
SELECT store_id, storename, city, country, location, feature, value
FROM sales JOIN listed USING (store_id)
"""
