"""DuckDB SQL equivalents of the queries in :mod:`aislewise.queries.matching`."""

from aislewise.queries.inputs_sql import (
    SIMILARITY_DESC,
    EDITED_CATALOG,
    FROM_RECEIPTS,
    MATCHING,
    PROFILES,
    RULES,
    from_receipts,
    with_ctes,
)


def row_number_within(group: str) -> str:
    return f"row_number() OVER (PARTITION BY {group} ORDER BY {SIMILARITY_DESC}, product_id)"


RECOMMEND = f"{FROM_RECEIPTS} SELECT * FROM recommendations"

COSINE_SIMILARITY = f"{FROM_RECEIPTS} SELECT * FROM scores"

RANK_PRODUCTS = f"""{FROM_RECEIPTS}
SELECT customer_id, product_id, {row_number_within("customer_id")} AS rank, similarity,
       history.product_id IS NOT NULL AS purchased
FROM scores SEMI JOIN target_customers USING (customer_id) JOIN products USING (subclass_id)
LEFT JOIN history USING (customer_id, product_id)"""

BEST_UNPURCHASED = f"""{FROM_RECEIPTS}
SELECT customer_id, {row_number_within("customer_id")} AS rank, product_id, subclass_id, similarity
FROM candidates QUALIFY rank <= 5"""

DIVERSIFY_CAPPED = f"""{FROM_RECEIPTS},
per_subclass AS (FROM candidates QUALIFY {row_number_within("customer_id, subclass_id")} = 1),
per_class AS (FROM per_subclass QUALIFY {row_number_within("customer_id, class_id")} <= 2)
SELECT customer_id, {row_number_within("customer_id")} AS rank, product_id, subclass_id, class_id,
       similarity
FROM per_class"""

RECOMMENDATION_COUNTS = f"""{FROM_RECEIPTS}
SELECT customer_id, count(product_id) AS recommendation_count
FROM active LEFT JOIN recommendations USING (customer_id) GROUP BY customer_id"""

_ORDER_STEPS = """
products AS (
    SELECT p_partkey AS product_id, p_name AS subclass, string_split(p_name, ' ')[-1] AS class_name,
           dense_rank() OVER (ORDER BY p_name) AS subclass_id,
           dense_rank() OVER (ORDER BY class_name) AS class_id
    FROM part WHERE p_name IS NOT NULL),
subclasses AS (SELECT DISTINCT subclass_id, class_id FROM products),
baskets AS (SELECT DISTINCT l_orderkey FROM lineitem),
items AS (
    SELECT l_orderkey AS basket_id, o_custkey AS customer_id, product_id,
           coalesce(subclass_id, -1) AS subclass_id, coalesce(class_id, -1) AS class_id
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
                  LEFT JOIN products ON product_id = l_partkey),
thresholds(level, least_support, least_confidence) AS (
    VALUES ('class', 4e-2, 40e-2), ('subclass', 4e-3, 7e-2))"""

RECOMMEND_FROM_ORDER_LINES = f"""{with_ctes(_ORDER_STEPS, PROFILES, RULES, MATCHING)}
SELECT customer_id, rank, product_id, subclass, class_name, similarity FROM recommendations"""

RECOMMENDATION_REASONS = f"""{FROM_RECEIPTS}
SELECT customer_id, product_id, similarity,
       sum(if(tier = 'own', term, 0)) AS own_part,
       sum(if(tier = 'sibling', term, 0)) AS sibling_part,
       sum(if(tier = 'direct', term, 0)) AS direct_part,
       sum(if(tier = 'indirect', term, 0)) AS indirect_part
FROM recommendations JOIN terms USING (customer_id, subclass_id) GROUP BY ALL"""

_OUTCOMES = f"""{from_receipts("bought_at < '2025-06-01'")},
later AS ({from_receipts("bought_at >= '2025-06-01'")}
    SELECT DISTINCT customer_id, product_id FROM items),
evaluated AS (FROM active SEMI JOIN later USING (customer_id)),
outcomes AS (
    SELECT customer_id, rank, similarity, later.product_id IS NOT NULL AS hit
    FROM recommendations SEMI JOIN evaluated USING (customer_id)
    LEFT JOIN later USING (customer_id, product_id))"""

RECOMMENDATION_BACKTEST = f"""{_OUTCOMES}
SELECT * EXCLUDE (reached), hits / nullif(recommended, 0) AS precision_at_k,
       reached / nullif(customer_count, 0) AS hit_rate
FROM (SELECT k::BIGINT AS k, (SELECT count(*) FROM evaluated) AS customer_count,
             count(rank) AS recommended, count(*) FILTER (hit) AS hits,
             count(DISTINCT customer_id) FILTER (hit) AS reached
      FROM (VALUES (1), (3), (5), (10)) cutoffs(k) LEFT JOIN outcomes ON rank <= k GROUP BY k)"""

RECOMMENDATION_CALIBRATION = f"""{_OUTCOMES}
SELECT least(floor(round(similarity * 10, 9)), 9) / 10 AS least_similarity,
       count(*) AS recommended, count(*) FILTER (hit) AS hits, hits / recommended AS precision,
       sum(hits) OVER upwards / sum(recommended) OVER upwards AS precision_from_here
FROM outcomes GROUP BY least_similarity WINDOW upwards AS (ORDER BY least_similarity DESC)"""

RECOMMENDATION_NOVELTY = f"""{FROM_RECEIPTS}
SELECT class_id,
       CASE WHEN subclass_id IN (SELECT subclass_id FROM items WHERE customer_id = r.customer_id)
                THEN 'new_product'
            WHEN class_id IN (SELECT class_id FROM items WHERE customer_id = r.customer_id)
                THEN 'new_subclass'
            ELSE 'new_class' END AS novelty,
       count(*) AS recommendation_count, avg(similarity) AS mean_similarity
FROM recommendations r GROUP BY class_id, novelty"""

RECOMMENDATION_EXPOSURE = f"""{FROM_RECEIPTS}
SELECT product_id, count(rank) AS offered_count, count(*) FILTER (rank = 1) AS first_count,
       coalesce(buyers, 0) AS buyer_count, avg(similarity) AS mean_similarity
FROM products LEFT JOIN recommendations USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS buyers FROM history GROUP BY ALL) USING (product_id)
GROUP BY product_id, buyers"""

RECOMMENDATION_CHANGES = f"""
SELECT customer_id, product_id, if(a.rank IS NULL, 'added', 'dropped') AS status,
       coalesce(a.rank, b.rank) AS rank, coalesce(a.similarity, b.similarity) AS similarity
FROM ({RECOMMEND}) a
FULL JOIN ({from_receipts(catalog=EDITED_CATALOG)} SELECT * FROM recommendations) b
     USING (customer_id, product_id)
WHERE a.rank IS NULL OR b.rank IS NULL"""

SUBCLASS_AUDIENCES = f"""{FROM_RECEIPTS}
SELECT subclass_id, customer_id,
       row_number() OVER (PARTITION BY subclass_id ORDER BY {SIMILARITY_DESC}, customer_id) AS rank,
       similarity
FROM scores SEMI JOIN products USING (subclass_id) ANTI JOIN items USING (customer_id, subclass_id)
QUALIFY rank <= 100"""
