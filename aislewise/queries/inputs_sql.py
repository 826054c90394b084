"""Reference implementation of the recommender pipeline as DuckDB common table expressions.

Each CTE follows its definition without optimization: every product is scored for every customer,
and caps are applied to the full lists. The SQL for individual queries builds on these CTEs.
"""

TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def cut(text_expr: str, separator: str) -> str:
    """Build SQL to trim and split a string, drop trailing empty tokens, and trim each token."""
    trimmed = TRIM.format(text_expr)
    body = f"rtrim({trimmed}, '{separator}')"
    return f"""CASE WHEN {trimmed} = '' THEN [''] WHEN {body} = '' THEN []
        ELSE [{TRIM.format("piece")} FOR piece IN string_split({body}, '{separator}')] END"""


CATALOG = """
catalog AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no, line FROM catalog_lines)"""

EDITED_CATALOG = """
catalog AS (
    SELECT row_number() OVER (ORDER BY feed, id) - 1 AS line_no, line
    FROM (SELECT 0 AS feed, line_id AS id, line FROM catalog_lines
          UNION SELECT 1, update_id, line FROM catalog_updates))"""

TAXONOMY = f"""
fields AS (SELECT line_no, {cut("line", ",")} AS fields FROM catalog),
paths AS (SELECT line_no, fields[1] AS product, {cut("fields[2]", "/")} AS path FROM fields),
entries AS (
    SELECT *, path[1] AS class_name, coalesce(path[2], path[1]) AS subclass
    FROM paths WHERE len(path) > 0),
classes AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) - 1 AS class_id, class_name
    FROM entries GROUP BY class_name),
subclasses AS (
    SELECT subclass_id, subclass, class_id, class_name
    FROM (SELECT row_number() OVER (ORDER BY min(line_no)) - 1 AS subclass_id, subclass,
                 arg_max(class_name, line_no) AS class_name
          FROM entries GROUP BY subclass) JOIN classes USING (class_name)),
products AS (
    SELECT product_id, product, subclass_id, subclass, class_id, class_name
    FROM (SELECT row_number() OVER (ORDER BY min(line_no)) - 1 AS product_id, product,
                 arg_max(subclass, line_no) AS subclass
          FROM entries GROUP BY product) JOIN subclasses USING (subclass))"""

FILE_BASKETS = f"""
baskets AS (
    SELECT basket_id, {cut("line", ",")} AS names,
           ('0x' || md5('1:' || basket_id)[:8])::BIGINT % 100 AS customer_id
    FROM (SELECT row_number() OVER (ORDER BY line_id) - 1 AS basket_id, line FROM basket_lines))"""

RECEIPT_BASKETS = """
baskets AS (
    SELECT DISTINCT receipt_id AS basket_id, customer_id, store_id, bought_at, posted_at,
           products AS names
    FROM {receipts} WHERE {condition})"""

ITEMS = f"""
items AS (
    SELECT basket_id, customer_id, pos, name, coalesce(product_id, -1) AS product_id,
           coalesce(subclass_id, -1) AS subclass_id, coalesce(class_id, -1) AS class_id
    FROM (SELECT basket_id, customer_id, unnest(range(len(names))) AS pos,
                 {TRIM.format("unnest(names)")} AS name
          FROM baskets) LEFT JOIN products ON name = product)"""

PROFILES = """
categorized AS (
    SELECT basket_id, customer_id, 'class' AS level, class_id AS category_id FROM items
    UNION ALL SELECT basket_id, customer_id, 'subclass', subclass_id FROM items),
active AS (SELECT DISTINCT customer_id FROM items WHERE customer_id IS NOT NULL),
history AS (
    SELECT DISTINCT customer_id, product_id
    FROM items WHERE customer_id IS NOT NULL AND subclass_id != -1),
shares AS (
    SELECT customer_id, level, category_id, count(*) AS item_count,
           count(*) / sum(count(*)) OVER (PARTITION BY customer_id, level) AS share
    FROM categorized WHERE customer_id IS NOT NULL GROUP BY customer_id, level, category_id),
factors AS (
    SELECT level, category_id, count(*) AS buyer_count, sum(share) AS share_total,
           (SELECT count(*) FROM active) / sum(share) AS factor
    FROM shares GROUP BY level, category_id),
profiles AS (
    SELECT shares.*, share * factor AS normalized
    FROM shares JOIN factors USING (level, category_id)),
tastes AS (
    SELECT customer_id, category_id AS dim_id, item_count, normalized,
           sqrt(sum(normalized * normalized) OVER (PARTITION BY customer_id)) AS taste_length
    FROM profiles WHERE level = 'subclass'),
open_subclasses AS (
    SELECT customer_id, subclass_id, product_count, bought_count, normalized
    FROM (SELECT customer_id, subclass_id, count(*) AS bought_count
          FROM history JOIN products USING (product_id) GROUP BY ALL)
    JOIN (SELECT subclass_id, count(*) AS product_count FROM products GROUP BY ALL)
         USING (subclass_id)
    JOIN (SELECT *, dim_id AS subclass_id FROM tastes) USING (customer_id, subclass_id)
    WHERE bought_count < product_count),
top_subclasses AS (
    SELECT customer_id, subclass_id, normalized, row_number() OVER (
               PARTITION BY customer_id ORDER BY round(normalized, 9) DESC, subclass_id) AS rank
    FROM open_subclasses QUALIFY rank <= 5)"""

DEFAULT_THRESHOLDS = """
thresholds(level, least_support, least_confidence) AS (
    VALUES ('class', 4e-2, 30e-2), ('subclass', 4e-2, 30e-2))"""

RULES = """
members AS (SELECT DISTINCT basket_id, level, category_id FROM categorized),
pairs AS (
    SELECT level, antecedent, consequent, basket_count, baskets,
           basket_count / baskets AS support, basket_count / holders AS confidence
    FROM (SELECT level, a.category_id AS antecedent, b.category_id AS consequent,
                 count(*) AS basket_count
          FROM members a JOIN members b USING (basket_id, level)
          WHERE a.category_id != b.category_id GROUP BY ALL)
    JOIN (SELECT level, category_id AS antecedent, count(*) AS holders,
                 (SELECT count(*) FROM baskets) AS baskets
          FROM members GROUP BY level, category_id) USING (level, antecedent)),
rules AS (
    SELECT level, antecedent, consequent, basket_count, support, confidence
    FROM pairs JOIN thresholds USING (level)
    WHERE basket_count >= least_support * baskets AND confidence >= least_confidence)"""

SIMILARITY_DESC = "round(similarity, 9) DESC"

MATCHING = f"""
tiers(subclass_id, dim_id, precedence) AS (
    SELECT subclass_id, subclass_id, 1 FROM subclasses
    UNION ALL
    SELECT s.subclass_id, d.subclass_id, 2 FROM subclasses s JOIN subclasses d USING (class_id)
    UNION ALL
    SELECT antecedent, consequent, 3 FROM rules WHERE level = 'subclass' AND antecedent != -1
    UNION ALL
    SELECT s.subclass_id, d.subclass_id, 4
    FROM rules JOIN subclasses s ON s.class_id = antecedent
               JOIN subclasses d ON d.class_id = consequent
    WHERE level = 'class'),
affinity AS (
    SELECT subclass_id, dim_id, ['own', 'sibling', 'direct', 'indirect'][min(precedence)] AS tier,
           [1e0, 5e-1, 1e0, 25e-2][min(precedence)] AS weight
    FROM tiers GROUP BY subclass_id, dim_id),
vectors AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY subclass_id)) AS vector_length
    FROM affinity),
terms AS (
    SELECT customer_id, subclass_id, tier,
           normalized * weight / (taste_length * vector_length) AS term
    FROM tastes JOIN vectors USING (dim_id)),
scores AS (SELECT customer_id, subclass_id, sum(term) AS similarity FROM terms GROUP BY ALL),
candidates AS (
    SELECT customer_id, products.*, similarity
    FROM scores JOIN products USING (subclass_id)
    ANTI JOIN history USING (customer_id, product_id)),
recommendations AS (
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY {SIMILARITY_DESC}, product_id) AS rank,
           * EXCLUDE (customer_id)
    FROM (FROM candidates QUALIFY 1 = row_number() OVER (
              PARTITION BY customer_id, class_id ORDER BY {SIMILARITY_DESC}, product_id)))"""


def with_ctes(*ctes: str) -> str:
    return f"WITH RECURSIVE {','.join(ctes)}"


def from_receipts(
    condition: str = "true", catalog: str = CATALOG, source: str = "receipts"
) -> str:
    """Build the pipeline's WITH clause over the receipts in ``source`` that match ``condition``."""
    baskets_cte = RECEIPT_BASKETS.format(receipts=source, condition=condition)
    return with_ctes(
        catalog,
        TAXONOMY,
        baskets_cte,
        ITEMS,
        PROFILES,
        DEFAULT_THRESHOLDS,
        RULES,
        MATCHING,
    )


FROM_RECEIPTS = from_receipts()
FROM_FILES = with_ctes(
    CATALOG,
    TAXONOMY,
    FILE_BASKETS,
    ITEMS,
    PROFILES,
    DEFAULT_THRESHOLDS,
    RULES,
    MATCHING,
)
