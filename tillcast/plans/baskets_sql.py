"""DuckDB reference query for receipt baskets."""

from tillcast.plans.scopes_sql import COSTED_STORE_LINES

RECEIPT_BASKETS = f"""
SELECT idstore AS store_id, receipt, min(fulldate) AS first_ds, count(*) AS n_lines,
       sum(unitssold)::BIGINT AS units,
       sum(unitssold * priceeur)::DOUBLE AS revenue,
       sum(unitssold * (priceeur - costeur))::DOUBLE AS profit,
       count(DISTINCT idproduct) AS n_products,
       count(DISTINCT category) AS n_categories
FROM {COSTED_STORE_LINES}
WHERE receipt IS NOT NULL
GROUP BY ALL
"""
