"""Test every query that can be expressed in SQL against its reference statement."""

import pytest

from aislewise.queries import (
    affinity_sql,
    baskets_sql,
    catalog_sql,
    files_sql,
    insight_sql,
    matching_sql,
    profiles_sql,
    rules_sql,
    segments_sql,
    streams_sql,
)
from aislewise.queries.index import all_queries
from tests.support import assert_frames_equal

BATCH_SQL_MODULES = (
    files_sql,
    catalog_sql,
    baskets_sql,
    profiles_sql,
    rules_sql,
    affinity_sql,
    insight_sql,
    matching_sql,
    segments_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in BATCH_SQL_MODULES
    for name in all_queries()
    if hasattr(module, name.upper())
} | {
    "stream_basket_ingest": streams_sql.PRODUCT_DEMAND,
    "stream_customer_profiles": profiles_sql.CUSTOMER_PROFILES,
    "stream_purchase_history": streams_sql.FIRST_PURCHASES,
    "stream_daily_class_demand": streams_sql.DAILY_CLASS_DEMAND,
    "stream_pair_rules": rules_sql.PAIR_RULES,
    "stream_association_rules": rules_sql.ASSOCIATION_RULES,
    "stream_recommendations": streams_sql.CURRENT_RECOMMENDATIONS,
    "stream_checkout_suggestions": streams_sql.CHECKOUT_SUGGESTIONS,
    "stream_request_answers": streams_sql.REQUEST_ANSWERS,
}

# Together, these queries cover every operator that has a separate plan for large inputs.
BROAD_COVERAGE_QUERIES = """
    recommend recommend_from_files taxonomy_append best_unpurchased recommendation_reasons
    subclass_audiences rank_products store_rules product_pair_rules basket_completion
    recommend_within_segment resolve_targets unknown_items stream_checkout_suggestions
    taxonomy_child_pages erase_customers rule_holdout
""".split()


def pytest_generate_tests(metafunc):
    selected = (
        STATEMENTS
        if metafunc.config.getoption("exhaustive")
        else BROAD_COVERAGE_QUERIES
    )
    cases = [
        *((name, data, False) for data in ("awkward", "empty") for name in STATEMENTS),
        *(
            (name, data, False)
            for data in ("uncatalogued", "sf0.01")
            for name in selected
        ),
        *((name, "awkward", True) for name in selected),
    ]
    metafunc.parametrize(("name", "data", "large_scale"), cases)


@pytest.fixture(scope="module", autouse=True)
def start_selected_cases(request, runner):
    for item in request.session.items:
        if item.module is request.module:
            runner.start(**item.callspec.params)


def test_query_matches_reference_sql(runner, name, data, large_scale):
    assert_frames_equal(
        runner.result(name, data, large_scale), runner.sql(STATEMENTS[name], data)
    )
