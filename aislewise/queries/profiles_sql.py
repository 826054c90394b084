"""DuckDB SQL equivalents of the queries in :mod:`aislewise.queries.profiles`."""

from aislewise.queries.inputs_sql import EDITED_CATALOG, FROM_RECEIPTS, from_receipts

CUSTOMER_PROFILES = f"{FROM_RECEIPTS} SELECT * FROM profiles"

PROFILE_MERGE = f"""{FROM_RECEIPTS}
SELECT customer_id, level, category_id, count(*) AS item_count,
       date_trunc('month', max(posted_at))::DATE AS last_batch
FROM categorized JOIN baskets USING (basket_id, customer_id) GROUP BY ALL"""

PROFILE_RESTATEMENT = f"""
SELECT customer_id, level, category_id, coalesce(a.item_count, 0) AS count_before,
       coalesce(b.item_count, 0) AS count_after, b.normalized
FROM ({CUSTOMER_PROFILES}) a
FULL JOIN ({from_receipts(catalog=EDITED_CATALOG)} SELECT * FROM profiles) b
     USING (customer_id, level, category_id)"""

CUSTOMER_TOTALS = f"""{FROM_RECEIPTS}
SELECT customer_id, level, sum(item_count)::BIGINT AS total, count(*) AS category_count
FROM shares GROUP BY ALL"""

ACTIVE_CUSTOMERS = """
SELECT count(*) AS customer_count,
       coalesce(array_to_string(list(customer_id ORDER BY customer_id)[:5], ','), '') AS sample_ids
FROM (SELECT DISTINCT customer_id FROM receipts WHERE len(products) > 0)
WHERE customer_id IS NOT NULL"""

NORMALIZATION_FACTORS = f"{FROM_RECEIPTS} SELECT * FROM factors"

_PER_LEVEL = (
    "FROM (VALUES ('class'), ('subclass')) levels(level) LEFT JOIN shares USING (level)"
)

CHECK_ITEM_CONSERVATION = f"""{FROM_RECEIPTS}
SELECT *, expected = actual AS ok
FROM (SELECT level,
             (SELECT coalesce(sum(len(names)), 0)::BIGINT
              FROM baskets WHERE customer_id IS NOT NULL) AS expected,
             coalesce(sum(item_count), 0)::BIGINT AS actual
      {_PER_LEVEL} GROUP BY level)"""

CHECK_SHARE_SUMS = f"""{FROM_RECEIPTS}
SELECT *, abs(expected - actual) < greatest(1e-7, 1e-9 * expected) AS ok
FROM (SELECT level,
             (SELECT count(DISTINCT customer_id) FROM baskets WHERE len(names) > 0) AS expected,
             coalesce(sum(share), 0) AS actual
      {_PER_LEVEL} GROUP BY level)"""

PURCHASE_HISTORY = (
    f"{FROM_RECEIPTS} SELECT * FROM history JOIN products USING (product_id)"
)

PROFILE_DRIFT = f"""
SELECT customer_id, sum(a.item_count)::BIGINT AS items_before,
       sum(b.item_count)::BIGINT AS items_after,
       coalesce(sum(a.normalized * b.normalized / a.taste_length / b.taste_length), 0) AS similarity
FROM ({from_receipts("bought_at < '2025-04-01'")} SELECT * FROM tastes) a
FULL JOIN ({from_receipts("bought_at >= '2025-04-01'")} SELECT * FROM tastes) b
     USING (customer_id, dim_id)
GROUP BY customer_id HAVING items_before > 0 AND items_after > 0"""

_LISTED = "coalesce(customer_id IN (SELECT customer_id FROM target_customers), false)"
_ANONYMIZED = f"(SELECT * REPLACE (if({_LISTED}, NULL, customer_id) AS customer_id) FROM receipts)"

ERASE_CUSTOMERS = f"""{from_receipts(source=_ANONYMIZED)}
SELECT customer_id, {_LISTED} AS is_erased, coalesce(spent, 0)::BIGINT AS item_count,
       coalesce(interest, 0) AS normalized_sum, coalesce(bought, 0) AS history_count,
       coalesce(offers, '') AS product_ids, coalesce(fit, 0) AS similarity_sum
FROM (SELECT DISTINCT customer_id FROM receipts WHERE customer_id IS NOT NULL AND len(products) > 0)
LEFT JOIN (SELECT customer_id, sum(item_count) AS spent, sum(normalized) AS interest
           FROM tastes GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS bought FROM history GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, string_agg(product_id, ',' ORDER BY rank) AS offers,
                  sum(similarity) AS fit
           FROM recommendations GROUP BY ALL) USING (customer_id)"""
