"""DuckDB SQL queries for the site type reports."""

from tillcast.plans.segment_reports import BOX_METRICS, PROFILE_FEATURES
from tillcast.plans.store_features_sql import STORE_FEATURE_MATRIX
from tillcast.plans.store_space_sql import STANDARDIZED_FEATURES, STORE_VECTORS

SITE_TYPE_PROFILE = f"""
SELECT *, (mean_value - min(mean_value) OVER types)
          / (max(mean_value) OVER types - min(mean_value) OVER types + 1e-9) AS normalized
FROM (
    SELECT location, feature, count(*) AS n_stores, avg(value) AS mean_value
    FROM ({STORE_FEATURE_MATRIX})
    WHERE location IS NOT NULL
      AND (feature IN {PROFILE_FEATURES} OR starts_with(feature, 'cat_share_'))
    GROUP BY ALL
)
WINDOW types AS (PARTITION BY feature)
"""

_FENCED_METRICS = f"""
SELECT store_id, location, feature AS metric, value,
       quantile_cont(value, 0.25) OVER box AS q1,
       quantile_cont(value, 0.5) OVER box AS median,
       quantile_cont(value, 0.75) OVER box AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence,
       q3 + 1.5 * (q3 - q1) AS high_fence
FROM ({STORE_FEATURE_MATRIX})
WHERE location IS NOT NULL AND feature IN {BOX_METRICS}
WINDOW box AS (PARTITION BY location, feature)
"""

SITE_TYPE_BOX_STATS = f"""
SELECT location, metric, count(*) AS n_stores, q1, median, q3,
       least(min(value) FILTER (value >= low_fence), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= high_fence), q3) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM ({_FENCED_METRICS})
GROUP BY location, metric, q1, median, q3
"""

SITE_TYPE_OUTLIERS = f"""
SELECT store_id, metric, location, if(value > high_fence, 'high', 'low') AS side, value,
       if(value > high_fence, high_fence, low_fence) AS fence
FROM ({_FENCED_METRICS})
WHERE value NOT BETWEEN low_fence AND high_fence
"""

SITE_TYPE_INERTIA = f"""
WITH offsets AS (
    SELECT location, store_id, z - avg(z) OVER (PARTITION BY location, feature) AS gap
    FROM ({STANDARDIZED_FEATURES}) JOIN dimstore ON id = store_id
    WHERE location IS NOT NULL
)
SELECT location, count(DISTINCT store_id) AS n_stores, sum(gap * gap) AS inertia,
       sum(sum(gap * gap)) OVER () AS total_inertia
FROM offsets
GROUP BY location
"""

SITE_TYPE_SILHOUETTE = f"""
WITH stores AS (FROM ({STORE_VECTORS}) WHERE location IS NOT NULL),
to_groups AS (
    SELECT a.store_id, a.location, b.location AS towards,
           avg(list_distance(a.vector, b.vector)) AS distance
    FROM stores a LEFT JOIN stores b ON a.store_id != b.store_id
    GROUP BY ALL
), nearest AS (
    SELECT store_id, location,
           min(distance) FILTER (towards = location) AS own_distance,
           min(distance) FILTER (towards != location) AS other_distance
    FROM to_groups
    GROUP BY ALL
), scored AS (
    SELECT *, coalesce((other_distance - own_distance)
                       / nullif(greatest(own_distance, other_distance), 0), 0) AS silhouette
    FROM nearest
)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM scored
"""
