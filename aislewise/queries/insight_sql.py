"""DuckDB SQL equivalents of the queries in :mod:`aislewise.queries.insight`."""

from aislewise.queries.inputs_sql import SIMILARITY_DESC, FROM_RECEIPTS

RESOLVE_TARGETS = """
WITH active AS (
    SELECT DISTINCT customer_id AS id FROM receipts WHERE id IS NOT NULL AND len(products) > 0)
SELECT DISTINCT request_id, r.customer_id AS requested_id,
       coalesce(id, (SELECT min(id) FROM active)) AS customer_id, id IS NULL AS is_fallback
FROM rec_requests r LEFT JOIN active ON id = r.customer_id WHERE EXISTS (FROM active)"""

OPEN_SUBCLASSES = f"{FROM_RECEIPTS} SELECT * FROM open_subclasses"

TOP_SUBCLASSES = f"""{FROM_RECEIPTS}
SELECT customer_id, rank, subclasses.*, normalized
FROM top_subclasses JOIN subclasses USING (subclass_id)"""

UNPURCHASED_PRODUCTS = f"""{FROM_RECEIPTS}
SELECT customer_id, rank AS subclass_rank, subclass_id, product_id, product
FROM top_subclasses SEMI JOIN target_customers USING (customer_id)
JOIN products USING (subclass_id) ANTI JOIN history USING (customer_id, product_id)"""

SIMILAR_CUSTOMERS = f"""{FROM_RECEIPTS}
SELECT customer_id, neighbour_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY {SIMILARITY_DESC}, neighbour_id) AS rank,
       similarity
FROM (SELECT a.customer_id, b.customer_id AS neighbour_id,
             sum(a.normalized * b.normalized / (a.taste_length * b.taste_length)) AS similarity
      FROM (FROM tastes SEMI JOIN target_customers USING (customer_id)) a
      JOIN tastes b USING (dim_id) WHERE a.customer_id != b.customer_id GROUP BY ALL)
QUALIFY rank <= 5"""
