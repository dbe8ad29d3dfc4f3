"""DuckDB reference query for product affinity."""

from tillcast.plans.scopes_sql import JOIN_PRODUCT, JOIN_STORE

PRODUCT_AFFINITY = f"""
WITH bought AS (
    SELECT DISTINCT idstore, receipt, idproduct
    FROM factsales {JOIN_STORE} {JOIN_PRODUCT}
    WHERE receipt IS NOT NULL AND unitssold > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY idproduct) AS n FROM bought
), pairs AS (
    SELECT a.idproduct AS product_id, b.idproduct AS partner_id,
           count(*) AS n_both, a.n AS n_product, b.n AS n_partner
    FROM items a JOIN items b USING (idstore, receipt)
    WHERE a.idproduct != b.idproduct
    GROUP BY ALL
)
SELECT pairs.*, n_both / n_baskets AS support, n_both / n_product AS confidence,
       n_baskets * n_both / (n_product * n_partner) AS lift
FROM pairs, (SELECT count(DISTINCT (idstore, receipt)) AS n_baskets FROM bought)
WHERE n_both >= 5
"""
