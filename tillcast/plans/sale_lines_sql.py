"""DuckDB SQL queries for line-level sales results."""

from tillcast.plans.scopes_sql import IS_COSTED, JOIN_DATE, JOIN_PRODUCT, JOIN_STORE

SALES_STAR_JOIN = f"""
SELECT idstore AS store_id, idproduct AS product_id, fulldate AS ds, receipt, unitssold,
       category, storename, city, country, location
FROM factsales {JOIN_STORE} {JOIN_PRODUCT} {JOIN_DATE}
"""

VALID_SALES_LINES = f"""
SELECT idstore, idproduct, idcalendar, receipt, unitssold,
       coalesce(NOT iscostmissing, false) AS costed
FROM factsales {JOIN_PRODUCT}
WHERE NOT ispricemissing
"""

LINE_FINANCIALS = f"""
SELECT idstore, idproduct, idcalendar, receipt, unitssold,
       (unitssold * priceeur)::DOUBLE AS revenue,
       (unitssold * costeur)::DOUBLE AS cost,
       (unitssold * (priceeur - costeur))::DOUBLE AS profit
FROM factsales {JOIN_PRODUCT}
WHERE {IS_COSTED}
"""
