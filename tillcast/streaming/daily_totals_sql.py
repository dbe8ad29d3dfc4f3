"""DuckDB SQL for the final daily totals once all sale lines have been processed."""

from tillcast.plans.scopes_sql import PRICED_LINES

FINAL_DAILY_SALES = f"""
SELECT fulldate AS ds, count(*) AS n_lines, sum(unitssold)::BIGINT AS units_sold,
       sum(unitssold * priceeur)::DOUBLE AS revenue
FROM {PRICED_LINES}
GROUP BY ALL
"""
