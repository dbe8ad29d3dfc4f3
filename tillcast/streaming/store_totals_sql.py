"""DuckDB SQL for the final store totals once all sale lines have been processed."""

from tillcast.plans.store_features_sql import STORE_SALES_FEATURES

FINAL_STORE_FEATURES = f"""
SELECT store_id, total_rows, total_units, total_receipts, total_revenue, total_profit,
       n_products_sold, active_days
FROM ({STORE_SALES_FEATURES})
"""
