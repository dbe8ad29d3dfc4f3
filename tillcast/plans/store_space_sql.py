"""Brute-force DuckDB SQL for standardised store features, correlations and nearest neighbours."""

from tillcast.plans.store_features import MODEL_FEATURES
from tillcast.plans.store_features_sql import STORE_FEATURE_MATRIX

STANDARDIZED_FEATURES = f"""
WITH inputs AS (
    SELECT *, list_position({MODEL_FEATURES}, feature) AS place
    FROM ({STORE_FEATURE_MATRIX})
    WHERE feature NOT IN ('total_rows', 'avg_units_per_line')
), scales AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) = max(value) AS is_constant,
           (row_number() OVER (ORDER BY place NULLS LAST, feature))::INTEGER AS position
    FROM inputs
    GROUP BY feature, place
)
SELECT store_id, position, feature, value, if(is_constant, 0, (value - mean) / deviation) AS z
FROM inputs JOIN scales USING (feature)
"""

FEATURE_CORRELATION = f"""
WITH scores AS ({STANDARDIZED_FEATURES})
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN max(a.z) > 0 AND max(b.z) > 0 THEN corr(a.value, b.value) END AS correlation
FROM scores a JOIN scores b ON a.store_id = b.store_id AND a.position < b.position
GROUP BY a.feature, b.feature
"""

STORE_VECTORS = f"""
SELECT store_id, location, country, list(z ORDER BY position) AS vector
FROM ({STANDARDIZED_FEATURES}) JOIN dimstore ON id = store_id
GROUP BY ALL
"""

SIMILAR_STORES = f"""
WITH stores AS ({STORE_VECTORS}),
distances AS (
    SELECT a.store_id, b.store_id AS peer_id, list_distance(a.vector, b.vector) AS distance
    FROM stores a JOIN stores b ON a.store_id != b.store_id
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY distance, peer_id))::INTEGER AS peer_rank,
       peer_id, distance
FROM distances
QUALIFY peer_rank <= 5
"""
