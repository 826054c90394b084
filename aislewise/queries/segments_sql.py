"""DuckDB SQL equivalents of fixed-initialization queries in :mod:`aislewise.queries.segments`."""

from aislewise.queries.inputs_sql import FROM_RECEIPTS
from aislewise.queries.matching_sql import row_number_within

_FEATURES = f"""{FROM_RECEIPTS},
features AS (
    SELECT customer_id, class_id, least(coalesce(normalized, 0), 5) AS feature
    FROM (SELECT customer_id, unnest((SELECT list(class_id) FROM classes)) AS class_id FROM active)
    LEFT JOIN (SELECT *, category_id AS class_id FROM profiles WHERE level = 'class')
         USING (customer_id, class_id))"""

_NEAREST = """
    SELECT customer_id, cluster_id, round(sum((feature - centre) ** 2), 9) AS sq_distance
    FROM points JOIN {} USING (class_id) GROUP BY customer_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sq_distance, cluster_id) = 1"""

# A dummy all-zero feature retains customers when there are no classes, without affecting distances.
_SEGMENTS = f"""{_FEATURES},
points AS MATERIALIZED (FROM features UNION ALL SELECT customer_id, -1, 0 FROM active),
centres(step, cluster_id, class_id, centre) AS (
    SELECT 0, dense_rank() OVER (ORDER BY customer_id) - 1 AS place, class_id, feature
    FROM points QUALIFY place < 7
    UNION ALL
    SELECT step + 1, cluster_id, class_id, coalesce(mean, centre)
    FROM centres LEFT JOIN (
        SELECT cluster_id, class_id, avg(feature) AS mean
        FROM ({_NEAREST.format("centres")}) JOIN points USING (customer_id) GROUP BY ALL)
        USING (cluster_id, class_id)
    WHERE step < 20),
segments AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size
    FROM ({_NEAREST.format("(FROM centres WHERE step = 20)")})),
favourites AS (
    SELECT cluster_id, product_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, product_id) AS rank,
           count(*) AS buyer_count, count(*) / size AS buyer_share
    FROM history JOIN segments USING (customer_id) GROUP BY cluster_id, product_id, size
    QUALIFY rank <= 100)"""

CLUSTER_FEATURES = f"{_FEATURES} SELECT * FROM features"

CLUSTER_FIXED_START = (
    f"{_SEGMENTS} SELECT customer_id, cluster_id, sq_distance FROM segments"
)

SEGMENT_PROFILES = f"""{_SEGMENTS}
SELECT cluster_id, class_id, class_name, count(*) AS customer_count,
       count(*) FILTER (feature > 0) AS buyer_count, avg(feature) AS mean_feature
FROM segments JOIN features USING (customer_id) JOIN classes USING (class_id) GROUP BY ALL"""

SEGMENT_SILHOUETTE = f"""{_SEGMENTS},
placed AS (FROM points JOIN segments USING (customer_id)),
distances AS (
    SELECT x.customer_id, x.cluster_id, x.cluster_id = y.cluster_id AS own,
           sum((x.feature - y.feature) ** 2) / nullif(y.size - own::INT, 0) AS mean_distance
    FROM placed x JOIN placed y USING (class_id)
    GROUP BY x.customer_id, x.cluster_id, y.cluster_id, y.size)
SELECT cluster_id, count(*) AS customer_count,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM (SELECT customer_id, cluster_id, min(mean_distance) FILTER (own) AS a,
             min(mean_distance) FILTER (NOT own) AS b
      FROM distances GROUP BY ALL)
GROUP BY cluster_id"""

SEGMENT_FAVOURITES = f"{_SEGMENTS} SELECT * FROM favourites"

RECOMMEND_WITHIN_SEGMENT = f"""{_SEGMENTS}
SELECT customer_id, cluster_id, {row_number_within("customer_id")} AS rank, product_id, class_id,
       similarity
FROM (FROM candidates JOIN segments USING (customer_id)
      SEMI JOIN favourites USING (cluster_id, product_id)
      QUALIFY {row_number_within("customer_id, class_id")} = 1)"""
