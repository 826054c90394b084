"""DuckDB reference SQL for :mod:`aislewise.queries.baskets`."""

from aislewise.queries.inputs_sql import FROM_FILES, FROM_RECEIPTS

BASKET_STATS = f"""{FROM_FILES}
SELECT count(*) AS basket_count, coalesce(sum(len(names)), 0)::BIGINT AS item_count,
       min(len(names)) AS min_size, max(len(names)) AS max_size, avg(len(names)) AS mean_size
FROM baskets"""

BASKET_SAMPLE = f"""{FROM_FILES}
SELECT basket_id, len(names) AS basket_size, coalesce(array_to_string(names, ', '), '') AS preview
FROM baskets ORDER BY basket_id LIMIT 5"""

ASSIGN_CUSTOMERS = f"{FROM_FILES} SELECT basket_id, customer_id FROM baskets"

ENCODE_BASKETS = f"""{FROM_RECEIPTS}
SELECT basket_id AS receipt_id, pos, customer_id, product_id, subclass_id, class_id FROM items"""

UNKNOWN_ITEMS = f"""{FROM_RECEIPTS}
SELECT name, count(*) AS item_count, count(DISTINCT basket_id) AS basket_count,
       count(DISTINCT customer_id) AS customer_count
FROM items WHERE product_id = -1 AND name IS NOT NULL GROUP BY name"""

BASKET_CATEGORY_SETS = f"""{FROM_RECEIPTS},
lists AS (
    SELECT basket_id, level, string_agg(category_id, ',' ORDER BY category_id) AS ids
    FROM members GROUP BY ALL)
SELECT basket_id AS receipt_id,
       coalesce(max(ids) FILTER (level = 'subclass'), '') AS subclass_ids,
       coalesce(max(ids) FILTER (level = 'class'), '') AS class_ids
FROM baskets LEFT JOIN lists USING (basket_id) GROUP BY basket_id"""

BASKET_SPENDING = f"""{FROM_RECEIPTS}
SELECT basket_id AS receipt_id, level, category_id, count(*) AS item_count
FROM categorized GROUP BY ALL"""
