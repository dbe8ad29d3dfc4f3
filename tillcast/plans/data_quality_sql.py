"""DuckDB reference queries for column profiling, the foreign key audit and scope reconciliation."""

from tillcast.plans.scopes_sql import (
    CATEGORISED_LINES,
    COSTED_STORE_LINES,
    DATED_LINES,
    PRICED_LINES,
    JOIN_PRODUCT,
)
from tillcast.sources.schemas import SCHEMAS

WAREHOUSE_CENSUS = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct
    FROM {table}
    """ for table, schema in SCHEMAS.items() for column in schema.fieldNames())

WAREHOUSE_KEY_AUDIT = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null,
           count({column}) - count(id) AS n_unmatched,
           count(id) AS n_matched,
           count(DISTINCT {column}) FILTER (id IS NULL) AS n_unmatched_ids
    FROM {table} LEFT JOIN {dimension} ON id = {column}
    """
    for table, column, dimension in [
        ("factsales", "idstore", "dimstore"),
        ("factsales", "idproduct", "dimproduct"),
        ("factsales", "idcalendar", "dimdate"),
        ("factinventory", "idstore", "dimstore"),
        ("factinventory", "idproduct", "dimproduct"),
    ]
)

SALES_SCOPE_RECONCILIATION = "UNION ALL".join(
    f"""
    SELECT '{scope}' AS scope, n_lines, units,
           (SELECT count(*) FROM factsales) - n_lines AS lines_lost,
           (SELECT coalesce(sum(unitssold), 0)::BIGINT FROM factsales) - units AS units_lost
    FROM (SELECT count(*) AS n_lines, coalesce(sum(unitssold), 0)::BIGINT AS units FROM {lines})
    """
    for scope, lines in [
        ("all", "factsales"),
        ("backtest", DATED_LINES),
        ("category_forecast", f"{CATEGORISED_LINES} WHERE category IS NOT NULL"),
        ("overall_forecast", PRICED_LINES),
        ("category_mix", f"factsales {JOIN_PRODUCT} WHERE idstore IS NOT NULL"),
        ("store_features", COSTED_STORE_LINES),
    ]
)
