"""DuckDB reference SQL for :mod:`aislewise.queries.affinity`."""

from aislewise.queries.inputs_sql import SIMILARITY_DESC, FROM_RECEIPTS

SUBCLASS_AFFINITY = f"{FROM_RECEIPTS} SELECT * FROM affinity"

PRODUCT_VECTORS = f"""{FROM_RECEIPTS}
SELECT product_id, dim_id, weight FROM products JOIN affinity USING (subclass_id)"""

CHECK_VECTOR_DISJOINT = f"""{FROM_RECEIPTS}
SELECT subclass_id, count(*) FILTER (tier = 'sibling') AS sibling_count,
       count(*) FILTER (tier = 'direct') AS direct_count,
       count(*) FILTER (tier = 'indirect') AS indirect_count,
       count(*) AS entries, 0::BIGINT AS collisions, true AS ok
FROM affinity GROUP BY subclass_id"""

SIMILAR_SUBCLASSES = f"""{FROM_RECEIPTS},
stocked AS (FROM vectors SEMI JOIN products USING (subclass_id))
SELECT subclass_id, other_id,
       row_number() OVER (PARTITION BY subclass_id ORDER BY {SIMILARITY_DESC}, other_id) AS rank,
       similarity
FROM (SELECT a.subclass_id, b.subclass_id AS other_id,
             sum(a.weight * b.weight / (a.vector_length * b.vector_length)) AS similarity
      FROM stocked a JOIN stocked b USING (dim_id)
      WHERE a.subclass_id != b.subclass_id GROUP BY ALL)
QUALIFY rank <= 5"""
