"""DuckDB SQL query for exported store totals. Empty strings become null, as in a CSV round trip."""

from tillcast.plans.store_features_sql import STORE_SALES_FEATURES

EXPORTED_STORE_TOTALS = f"""
SELECT store_id, nullif(storename, '') AS storename, nullif(city, '') AS city,
       nullif(country, '') AS country, nullif(location, '') AS location,
       total_units, total_revenue
FROM ({STORE_SALES_FEATURES})
"""
