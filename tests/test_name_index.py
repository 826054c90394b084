"""Map-side name lookup returns the same results as the join, without a shuffle."""

import random

import pytest

from aislewise.operators.baskets import (
    match_baskets,
    match_products,
    member_sets,
    explode_item_names,
    unpack_items,
)
from aislewise.operators.name_index import NameIndex
from aislewise.operators.taxonomy import ITEM_IDS
from aislewise.scaling.sized import local_frame
from tests.support import get_query_plan, rows, create_session, build_taxonomy

CATALOG = [
    "milk, Dairy/Milk",
    "crème, Dairy/Cream",
    "rye, Bakery/Bread",
    "bun, Bakery/Bread",
]
# Synthetic test data: padded, misspelt and deliberately corrupted names.
NAMES = [
    *(
        name.encode()
        for name in ("milk", "\t milk\x00", "Milk", "milk\u00a0", "crème ", "")
    ),
    *(b"rye", b"bun", b" ", b"\xffrye ", b"x" * 5000, None),
]


def create_baskets_df(spark, name_lists):
    df = local_frame(
        spark, list(enumerate(name_lists)), "basket_id long, names array<binary>"
    )
    return df.selectExpr("basket_id", "cast(names as array<string>) as names")


@pytest.mark.parametrize("catalog", [CATALOG, []])
@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_items_and_member_sets_match_join_results(spark, catalog, batch_rows):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    )
    rng = random.Random(0)
    name_lists = [rng.choices(NAMES, k=rng.randrange(8)) for _ in range(60)]
    baskets = create_baskets_df(
        session, [None, [], [None], *name_lists, [b"rye", b"milk"] * 3000, None]
    )
    taxonomy = build_taxonomy(session, catalog).stored()

    packed = taxonomy.name_index.pack(baskets)
    items = packed.selectExpr("basket_id", "posexplode(items) as (pos, item)")
    joined = match_products(explode_item_names(baskets, keep_empty=True), taxonomy)
    expected = rows(joined.where("pos is not null"), "basket_id", "pos", *ITEM_IDS)
    assert rows(items, "basket_id", "pos", "item.*") == expected
    assert rows(taxonomy.name_index.member_sets(baskets)) == rows(member_sets(joined))


def test_match_baskets_returns_expected_ids(any_scale):
    baskets = create_baskets_df(any_scale, [[b"bun ", b"tea", b"milk", b"bun"], None])
    packed = match_baskets(baskets, build_taxonomy(any_scale, CATALOG))
    assert rows(packed.selectExpr("basket_id", "sort_array(items)")) == [
        (0, [(-1, -1, -1, -1), (0, 0, 0, 0), (3, 1, 2, 1), (3, 1, 2, 1)]),
        (1, []),
    ]


def test_names_are_matched_once_without_a_shuffle(spark):
    baskets = create_baskets_df(spark, [[b"rye"]])
    taxonomy = build_taxonomy(spark, CATALOG)
    plan = get_query_plan(unpack_items(match_baskets(baskets, taxonomy)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert rows(match_baskets(baskets.where("false"), taxonomy)) == []


def test_rejects_catalog_above_broadcast_limit(large_scale):
    with pytest.raises(ValueError, match="broadcast limit"):
        NameIndex.of(build_taxonomy(large_scale, CATALOG).ids_by_name)
