"""DuckDB SQL equivalents of the queries in :mod:`aislewise.queries.rules`."""

from aislewise.queries.inputs_sql import FROM_RECEIPTS, from_receipts

# Level-wise search: within each basket, extend every frequent itemset with the basket's higher IDs.
_SEARCH = """
held(basket_id, level, itemset) AS (
    SELECT DISTINCT basket_id, level, []::BIGINT[] FROM {members}
    UNION ALL
    SELECT basket_id, level, list_append(itemset, category_id)
    FROM held JOIN {members} USING (basket_id, level)
    WHERE category_id > coalesce(itemset[-1], -2) AND {may_grow}
    QUALIFY count(*) OVER (PARTITION BY level, itemset, category_id)
            >= {support} * (SELECT count(*) FROM baskets)),
itemsets AS (
    SELECT level, itemset, count(*) AS basket_count,
           count(*) / (SELECT count(*) FROM baskets) AS support
    FROM held WHERE len(itemset) > 0 GROUP BY level, itemset)"""

_ALL_RULES = f"""
{_SEARCH.format(members="members", may_grow="true", support="4e-2")},
splits AS (
    SELECT *, [id FOR id IN itemset IF id != consequent] AS antecedent
    FROM (SELECT *, unnest(itemset) AS consequent FROM itemsets)),
all_rules AS (
    SELECT s.level, antecedent, consequent, s.basket_count, s.support,
           s.basket_count / a.basket_count AS confidence, confidence / c.support AS lift
    FROM splits s JOIN itemsets a ON a.level = s.level AND a.itemset = antecedent
                  JOIN itemsets c ON c.level = s.level AND c.itemset = [consequent]
    WHERE confidence >= 30e-2)"""

_ITEMSETS = f"{FROM_RECEIPTS},{_ALL_RULES}"

FREQUENT_ITEMSETS = f"""{_ITEMSETS}
SELECT level, array_to_string(itemset, ',') AS itemset, len(itemset) AS set_size, basket_count,
       support
FROM itemsets"""

CLOSED_ITEMSETS = f"""{_ITEMSETS}
SELECT s.level, array_to_string(s.itemset, ',') AS itemset, len(s.itemset) AS set_size,
       s.basket_count, s.support, count(larger.itemset) = 0 AS is_maximal
FROM itemsets s LEFT JOIN itemsets larger
     ON larger.level = s.level AND len(larger.itemset) > len(s.itemset)
        AND list_has_all(larger.itemset, s.itemset)
GROUP BY s.level, s.itemset, s.basket_count, s.support
HAVING coalesce(max(larger.basket_count), 0) < s.basket_count"""

PRODUCT_BUNDLES = f"""{FROM_RECEIPTS},
known AS (
    SELECT DISTINCT basket_id, 'product' AS level, product_id AS category_id
    FROM items WHERE product_id != -1),
{_SEARCH.format(members="known", may_grow="len(itemset) < 3", support="4e-3")}
SELECT array_to_string(b.itemset, ',') AS itemset, len(b.itemset) AS set_size, b.basket_count,
       b.support, b.support / product(one.support) AS lift,
       b.basket_count / max(one.basket_count) AS all_confidence
FROM (SELECT *, unnest(itemset) AS member FROM itemsets WHERE len(itemset) > 1) b
JOIN itemsets one ON one.itemset = [b.member]
GROUP BY b.itemset, b.basket_count, b.support"""

PRODUCTIVE_RULES = f"""{_ITEMSETS},
simpler AS (
    SELECT s.level, antecedent AS part, consequent,
           s.basket_count / coalesce(a.basket_count, (SELECT count(*) FROM baskets)) AS reached
    FROM splits s LEFT JOIN itemsets a ON a.level = s.level AND a.itemset = antecedent)
SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent)
FROM (SELECT all_rules.*, min(confidence - reached) AS improvement
      FROM all_rules JOIN simpler USING (level, consequent)
      WHERE len(part) < len(antecedent) AND list_has_all(antecedent, part) GROUP BY ALL)
WHERE improvement > 0"""

ASSOCIATION_RULES = f"""{_ITEMSETS}
SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent) FROM all_rules"""

RULE_HOLDOUT = f"""{from_receipts("bought_at < '2025-06-01'")},{_ALL_RULES},
later AS ({from_receipts("bought_at >= '2025-06-01'")}
    SELECT level AS later_level, list(category_id) AS ids FROM members GROUP BY basket_id, level),
retested AS (
    SELECT level, antecedent, consequent, confidence, count(ids) AS n,
           count(ids) FILTER (list_contains(ids, consequent)) AS hits
    FROM all_rules LEFT JOIN later ON later_level = level AND list_has_all(ids, antecedent)
    GROUP BY ALL)
SELECT level, array_to_string(antecedent, ',') AS antecedent, consequent, confidence,
       n AS later_holders, hits AS later_count, p AS later_confidence,
       CASE WHEN n = 0 THEN 'untested' WHEN p >= 30e-2 THEN 'holds'
            WHEN 30e-2 - p > 196e-2 * sqrt(30e-2 * 70e-2 / n) THEN 'broken' ELSE 'doubtful' END
           AS verdict
FROM (SELECT *, hits / nullif(n, 0) AS p FROM retested)"""

STORE_ITEMSET_CONTRAST = f"""{_ITEMSETS},
stores AS (
    SELECT store_id, count(*) AS inside,
           nullif((SELECT count(*) FROM baskets) - count(*), 0) AS outside
    FROM baskets GROUP BY store_id),
sold AS (
    SELECT store_id, level, itemset, count(*) AS here
    FROM held JOIN baskets USING (basket_id) WHERE len(itemset) > 1 GROUP BY ALL)
SELECT store_id, level, array_to_string(itemset, ',') AS itemset, here AS basket_count,
       here / inside AS support, (chain.basket_count - here) / outside AS other_support,
       (here / inside - other_support)
       / nullif(sqrt(chain.support * (1 - chain.support) * (1 / inside + 1 / outside)), 0)
           AS z_score
FROM sold JOIN stores USING (store_id) JOIN itemsets chain USING (level, itemset)"""

BASKET_COMPLETION = f"""{_ITEMSETS}
SELECT basket_id AS receipt_id, category_id AS subclass_id, count(*) AS rule_count,
       max(confidence) AS confidence
FROM held
JOIN (SELECT level, antecedent AS itemset, consequent AS category_id, confidence FROM all_rules)
     USING (level, itemset)
ANTI JOIN members USING (basket_id, level, category_id)
WHERE level = 'subclass' AND category_id != -1 GROUP BY ALL"""

PAIR_RULES = f"{FROM_RECEIPTS} SELECT * FROM rules"

PRODUCT_PAIR_RULES = f"""{FROM_RECEIPTS},
known AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders,
           (SELECT count(*) FROM baskets) AS total
    FROM (SELECT DISTINCT basket_id, product_id FROM items WHERE product_id != -1))
SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS basket_count,
       count(*) / a.holders AS confidence, count(*) / a.holders / (b.holders / a.total) AS lift
FROM known a JOIN known b USING (basket_id) WHERE a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders, a.total
HAVING basket_count >= 4e-3 * a.total AND confidence >= 30e-2"""


def _rules_by_group_sql(group: str) -> str:
    return f"""{FROM_RECEIPTS},
grouped AS (
    SELECT basket_id, {group} AS grp, count(*) OVER (PARTITION BY {group}) AS total
    FROM baskets WHERE {group} IS NOT NULL),
holding AS (
    SELECT *, count(*) OVER (PARTITION BY grp, category_id) AS holders
    FROM members JOIN grouped USING (basket_id) WHERE level = 'subclass'),
group_rules AS (
    SELECT a.grp, a.category_id AS antecedent, b.category_id AS consequent, a.total,
           count(*) AS basket_count, count(*) / a.holders AS confidence
    FROM holding a JOIN holding b USING (basket_id) WHERE a.category_id != b.category_id
    GROUP BY a.grp, a.category_id, b.category_id, a.total, a.holders
    HAVING basket_count >= 4e-2 * a.total AND confidence >= 30e-2)"""


STORE_RULES = f"""{_rules_by_group_sql("store_id")}
SELECT grp AS store_id, antecedent, consequent, total AS store_baskets, g.basket_count,
       g.confidence, level IS NULL AS is_local
FROM group_rules g LEFT JOIN (FROM rules WHERE level = 'subclass') USING (antecedent, consequent)"""

MONTHLY_RULE_CHANGES = f"""{_rules_by_group_sql("date_trunc('month', bought_at)")}
SELECT grp::DATE AS month_start, antecedent, consequent,
       CASE WHEN a.total IS NULL THEN 'gained' WHEN b.total IS NULL THEN 'lost' ELSE 'kept' END
           AS status,
       a.confidence AS confidence_before, b.confidence AS confidence_after
FROM (SELECT * REPLACE (grp + INTERVAL 1 MONTH AS grp) FROM group_rules) a
FULL JOIN group_rules b USING (grp, antecedent, consequent)
WHERE grp IN (SELECT grp FROM grouped INTERSECT SELECT grp + INTERVAL 1 MONTH FROM grouped)"""

RULE_THRESHOLD_SWEEP = f"""{FROM_RECEIPTS},
grid AS (
    SELECT *, unnest([7, 20, 30, 40, 60])::BIGINT AS confidence_percent
    FROM (SELECT level, unnest([4, 10, 20, 40, 80])::BIGINT AS support_permille FROM thresholds))
SELECT grid.*, count(antecedent) AS rule_count, count(DISTINCT antecedent) AS antecedent_count
FROM grid LEFT JOIN pairs
    ON pairs.level = grid.level AND basket_count >= support_permille / 1000 * baskets
       AND confidence >= confidence_percent / 100
GROUP BY ALL"""
