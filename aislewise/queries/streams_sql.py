"""Batch DuckDB SQL equivalents of the final results of :mod:`aislewise.queries.streams`."""

from aislewise.queries.catalog_sql import TAXONOMY_APPEND
from aislewise.queries.inputs_sql import SIMILARITY_DESC, FROM_FILES, FROM_RECEIPTS
from aislewise.queries.insight_sql import RESOLVE_TARGETS
from aislewise.queries.matching_sql import RECOMMEND

PRODUCT_DEMAND = f"""{FROM_FILES}
SELECT product_id, count(*) AS item_count, count(DISTINCT basket_id) AS basket_count
FROM items GROUP BY product_id"""

FIRST_PURCHASES = f"""{FROM_RECEIPTS}
SELECT customer_id, product_id, count(DISTINCT basket_id) AS receipt_count,
       first(basket_id ORDER BY bought_at NULLS LAST, basket_id) AS first_receipt_id
FROM items JOIN baskets USING (basket_id, customer_id) WHERE product_id != -1 GROUP BY ALL"""

DAILY_CLASS_DEMAND = f"""{FROM_RECEIPTS}
SELECT bought_at::DATE AS bought_on, class_id, count(*) AS item_count,
       count(DISTINCT basket_id) AS basket_count
FROM items JOIN baskets USING (basket_id) WHERE bought_at IS NOT NULL GROUP BY ALL"""

CURRENT_RECOMMENDATIONS = f"""
SELECT customer_id, rank, product_id, class_id, similarity FROM ({RECOMMEND})"""

# New product IDs depend on arrival order, so only the names are deterministic.
EDITED_PRODUCT_NAMES = f"SELECT product, subclass, class_name FROM ({TAXONOMY_APPEND})"

CHECKOUT_SUGGESTIONS = f"""{FROM_RECEIPTS},
contents AS (
    SELECT basket_id, subclass_id AS dim_id,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY basket_id)) AS amount
    FROM items GROUP BY basket_id, subclass_id)
SELECT basket_id AS receipt_id, subclass_id, similarity
FROM (SELECT basket_id, subclass_id, sum(amount * weight / vector_length) AS similarity
      FROM contents JOIN vectors USING (dim_id) GROUP BY ALL)
SEMI JOIN products USING (subclass_id) ANTI JOIN items USING (basket_id, subclass_id)
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY {SIMILARITY_DESC}, subclass_id) = 1"""

REQUEST_ANSWERS = f"""
SELECT request_id, customer_id, is_fallback, rank, product_id, similarity
FROM ({RESOLVE_TARGETS}) JOIN ({RECOMMEND}) USING (customer_id)"""
