"""DuckDB reference SQL for :mod:`aislewise.queries.catalog`."""

from aislewise.queries.inputs_sql import (
    CATALOG,
    EDITED_CATALOG,
    TAXONOMY,
    cut,
    with_ctes,
)

_STEPS = with_ctes(CATALOG, TAXONOMY)

BUILD_TAXONOMY = f"{_STEPS} SELECT * FROM products"

TAXONOMY_APPEND = f"""
SELECT b.*,
       CASE WHEN a.product IS NULL THEN 'new'
            WHEN a.subclass_id = b.subclass_id AND a.class_id = b.class_id THEN 'same'
            ELSE 'moved' END AS status
FROM ({with_ctes(EDITED_CATALOG, TAXONOMY)} SELECT * FROM products) b
LEFT JOIN ({BUILD_TAXONOMY}) a ON a.product = b.product"""

CATEGORIZE_PRODUCTS = f"""{_STEPS},
words AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS voters
    FROM (SELECT DISTINCT *, unnest(string_split(product, ' ')) AS word FROM products)
    WHERE word != ''),
votes AS (
    SELECT word, subclass_id, count(*) / sum(count(*)) OVER (PARTITION BY word) AS vote
    FROM words WHERE subclass != '?' GROUP BY word, subclass_id),
best AS (
    FROM (SELECT product_id, votes.subclass_id, sum(vote / voters) AS score
          FROM words JOIN votes USING (word) WHERE subclass = '?' GROUP BY ALL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY round(score, 9) DESC, subclass_id))
SELECT product_id, product, subclass_id, subclass, class_name, score
FROM (SELECT product_id, product FROM products WHERE subclass = '?')
LEFT JOIN best USING (product_id) LEFT JOIN subclasses USING (subclass_id)"""

CATALOG_REJECTS = f"""
WITH lines AS (
    SELECT 'catalog_lines' AS source, line_id AS row_id, line FROM catalog_lines
    UNION SELECT 'catalog_updates', update_id, line FROM catalog_updates)
SELECT source, row_id, line, if(len(fields) < 2, 'no_category', 'empty_path') AS reason
FROM (SELECT *, {cut("line", ",")} AS fields FROM lines)
WHERE len(fields) < 2 OR len({cut("fields[2]", "/")}) = 0"""

CATALOG_CONFLICTS = f"""{_STEPS}
SELECT level, name, count(*) AS line_count, count(DISTINCT parent) AS parent_count,
       arg_min(parent, line_no) AS first_parent, arg_max(parent, line_no) AS final_parent
FROM (SELECT line_no, 'product' AS level, product AS name, subclass AS parent FROM entries
      UNION ALL SELECT line_no, 'subclass', subclass, class_name FROM entries)
GROUP BY level, name HAVING parent_count > 1"""

TAXONOMY_IDS = f"""{_STEPS}
SELECT 'product' AS level, product_id AS node_id, product AS name, subclass_id AS parent_id
FROM products
UNION ALL SELECT 'subclass', subclass_id, subclass, class_id FROM subclasses
UNION ALL SELECT 'class', class_id, class_name, NULL FROM classes"""

TAXONOMY_CHILDREN = f"""{_STEPS}
SELECT level, parent_id, count(*) AS child_count, string_agg(child, ',' ORDER BY child) AS child_ids
FROM (SELECT 'subclass' AS level, subclass_id AS parent_id, product_id AS child FROM products
      UNION ALL SELECT 'class', class_id, subclass_id FROM subclasses)
GROUP BY level, parent_id"""

TAXONOMY_CHILD_PAGES = f"""{_STEPS}
SELECT level, parent_id, page, count(*) AS child_count, min(child) AS first_id,
       max(child) AS last_id, string_agg(child, ',' ORDER BY child) AS child_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY level, parent_id ORDER BY child) - 1) // 100 page
      FROM (SELECT 'subclass' AS level, subclass_id AS parent_id, product_id AS child FROM products
            UNION ALL SELECT 'class', class_id, subclass_id FROM subclasses))
GROUP BY level, parent_id, page"""

CATALOG_SUMMARY = f"""{_STEPS}
SELECT line_no, product, array_to_string(path, ', ') AS categories, count(*) OVER () AS entry_count
FROM entries ORDER BY line_no LIMIT 5"""
