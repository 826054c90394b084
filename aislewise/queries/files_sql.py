"""DuckDB SQL equivalents of the queries in :mod:`aislewise.queries.files`."""

from aislewise.queries.inputs_sql import FROM_FILES

_SERVED = f"""{FROM_FILES},
served AS (
    SELECT min(customer_id) AS customer_id, min(customer_id) != 0 AS is_fallback FROM active)"""

RECOMMEND_FROM_FILES = (
    f"{_SERVED} SELECT * FROM served JOIN recommendations USING (customer_id)"
)

CUSTOMER_REPORT_FROM_FILES = f"""{_SERVED}
SELECT customer_id, is_fallback, rank, normalized, products.*
FROM served JOIN top_subclasses USING (customer_id) JOIN products USING (subclass_id)
ANTI JOIN history USING (customer_id, product_id)"""

FULL_RUN_FROM_FILES = f"""
SELECT * FROM (
    SELECT 'report' AS section, * EXCLUDE (normalized), normalized AS score
    FROM ({CUSTOMER_REPORT_FROM_FILES})
    UNION ALL SELECT 'recommendation', * FROM ({RECOMMEND_FROM_FILES})
), ({FROM_FILES}
    SELECT count(*) AS customer_count,
           if(count(*) < 100, array_to_string(min(customer_id, 5), ', '), NULL) AS sample_ids
    FROM active)"""

RULES_FROM_FILES = f"""{FROM_FILES},
labels(at_level, id, name) AS (
    SELECT 'class', class_id, class_name FROM classes
    UNION ALL SELECT 'subclass', subclass_id, subclass FROM subclasses)
SELECT level, antecedent, a.name AS antecedent_name, consequent, c.name AS consequent_name,
       basket_count, support, confidence
FROM rules LEFT JOIN labels a ON a.at_level = level AND a.id = antecedent
           LEFT JOIN labels c ON c.at_level = level AND c.id = consequent"""

READ_BASKETS = f"""{FROM_FILES}
SELECT basket_id, len(names) AS basket_size, coalesce(array_to_string(names, ','), '') AS items
FROM baskets"""

READ_CATALOG = f"""{FROM_FILES}
SELECT line_no, product, array_to_string(path, '/') AS path, len(path) AS depth, class_name,
       subclass
FROM entries"""
