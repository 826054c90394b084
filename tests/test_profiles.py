"""Test customer profiles, their reconciliation checks, and the monthly merge."""

from contextlib import contextmanager
from pkgutil import resolve_name
from unittest.mock import patch

import pytest

from aislewise.errors import (
    ReceiptsChangedError,
    ReconciliationError,
    TaxonomyChangedError,
)
from aislewise.jobs import files
from aislewise.jobs.profiles import MonthlySpending, ProfileStore, publish_profiles
from aislewise.jobs.recommendations import publish_recommendations
from aislewise.operators.checks import reconcile, require_reconciled
from aislewise.operators.segments import class_features
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.customers import CustomerProfiles
from aislewise.queries.inputs import Inputs
from aislewise.queries.profiles_sql import PROFILE_MERGE
from aislewise.scaling.sized import local_frame
from aislewise.settings import CLASS
from aislewise.sources.tables import SCHEMAS
from aislewise.storage.tables import Table
from tests.shops import NEW_YEAR
from tests.support import (
    Outage,
    assert_frames_equal,
    fail_on_write,
    rows,
    build_sales,
    build_taxonomy,
)

CATALOG = ["a, X", "b, Y"]


@pytest.fixture(scope="module")
def receipts(spark):
    baskets = [
        (0, 7, ["a", "a", "c"]),
        (0, 7, ["a", "a", "c"]),
        (1, 7, ["b"]),
        (2, 8, ["b", None]),
    ]
    data = [
        (receipt_id, customer_id, 1, None, NEW_YEAR, names)
        for receipt_id, customer_id, names in baskets
    ]
    return local_frame(spark, data, SCHEMAS["receipts"])


@pytest.fixture(scope="module")
def taxonomy(spark):
    return build_taxonomy(spark, CATALOG)


def inject_row_loss(target: str, condition: str):
    """Patch the target function to drop output rows that match the condition."""
    original = resolve_name(target)
    return patch(
        target,
        lambda *args, **kwargs: original(*args, **kwargs).where(f"not ({condition})"),
    )


def test_profiles_count_repeated_and_unknown_items_and_include_non_buyers_in_mean(
    spark,
):
    baskets = [(0, ["a", "a", "?", "b"]), (8, []), (None, ["a"])]
    baskets += [(customer_id, ["b"]) for customer_id in range(1, 8)]
    profiles = CustomerProfiles.of(
        build_sales(spark, ["a, X", "b, Y"], baskets)
    ).profiles([CLASS])
    assert rows(profiles.where("customer_id = 0 and category_id < 1")) == [
        (0, "class", -1, 1, 0.25, 8.0),
        (0, "class", 0, 2, 0.5, 8.0),
    ]
    assert rows(class_features(profiles, 2, cap=5))[0] == (
        0,
        [5.0, pytest.approx(8 / 29)],
    )


def test_profiles_are_not_published_if_items_are_duplicated(spark, data_dirs, tmp_path):
    inputs = Inputs(spark, data_dirs["awkward"])
    nodes = inputs.taxonomy.nodes.frame
    invalid_taxonomy = Taxonomy.from_nodes(
        nodes.union(nodes.where("level = 'product'"))
    )
    with pytest.raises(ReconciliationError, match="but the baskets hold"):
        publish_profiles(inputs.table("receipts"), invalid_taxonomy, str(tmp_path))
    assert not Table(spark, str(tmp_path / "profiles")).exists()


def test_shares_must_sum_to_active_customer_count(spark):
    baskets = local_frame(
        spark, [(1, 2), (2, 1), (3, 0)], "customer_id long, basket_size long"
    )
    totals = [("class", 3, 2.0), ("subclass", 3, 2.000001)]
    profiles = local_frame(spark, totals, "level string, item_count long, share double")
    with pytest.raises(ReconciliationError, match="subclass shares sum to 2.000001"):
        require_reconciled(reconcile(baskets, profiles))


def test_restarted_merge_applies_each_month_exactly_once(
    spark, runner, data_dirs, tmp_path
):
    inputs = Inputs(spark, data_dirs["awkward"])

    def merge():
        spending = MonthlySpending(spark, str(tmp_path))
        return spending.merge(inputs.table("receipts"), inputs.taxonomy)

    with fail_on_write(3), pytest.raises(Outage):
        merge()
    assert merge() == [f"2025-0{month}-01" for month in range(3, 8)]
    assert merge() == []
    stored = MonthlySpending(spark, str(tmp_path)).table.read()
    assert_frames_equal(stored, runner.sql(PROFILE_MERGE, "awkward"))


@contextmanager
def losing_in_matching(condition):
    with inject_row_loss("aislewise.plans.sales.match_products", condition):
        with inject_row_loss("aislewise.plans.sales.match_baskets", condition):
            yield


def test_faulty_rollup_preserves_published_profiles(
    spark, receipts, taxonomy, tmp_path
):
    published = rows(publish_profiles(receipts, taxonomy, str(tmp_path)))
    with inject_row_loss(
        "aislewise.operators.profiles.spending_by_level", "category_id = -1"
    ):
        with pytest.raises(
            ReconciliationError, match="totals 4, but the baskets hold 6"
        ):
            publish_profiles(receipts, taxonomy, str(tmp_path))
    assert rows(Table(spark, f"{tmp_path}/profiles").read()) == published


@pytest.mark.parametrize("job", [publish_profiles, publish_recommendations])
def test_job_fails_if_matching_drops_a_receipt(receipts, taxonomy, tmp_path, job):
    with losing_in_matching("basket_id = 1"):
        with pytest.raises(
            ReconciliationError, match="totals 5, but the baskets hold 6"
        ):
            job(receipts, taxonomy, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [files.recommend_for_target, files.report_for_target, files.report_and_recommend],
)
def test_file_job_fails_if_matching_drops_a_line(spark, tmp_path, job):
    (tmp_path / "baskets").write_text("a,b\na\n")
    (tmp_path / "catalog").write_text("\n".join(CATALOG))
    options = files.FileOptions(
        f"{tmp_path}/baskets", f"{tmp_path}/catalog", f"{tmp_path}/out"
    )
    with losing_in_matching("basket_id = 1"):
        with pytest.raises(
            ReconciliationError, match="totals 2, but the baskets hold 3"
        ):
            job(spark, options)


def test_merge_rejects_late_receipts_or_changed_taxonomy(
    spark, receipts, taxonomy, tmp_path
):
    spending = MonthlySpending(spark, str(tmp_path))
    assert spending.merge(receipts.where("receipt_id < 2"), taxonomy) == ["2025-01-01"]
    with pytest.raises(
        ReceiptsChangedError, match="with 2 receipts .* now has 3 receipts"
    ):
        spending.merge(receipts, taxonomy)
    with pytest.raises(TaxonomyChangedError):
        spending.merge(
            receipts.where("receipt_id < 2"), build_taxonomy(spark, CATALOG[::-1])
        )


def test_restatement_reclassifies_items_exactly_once_across_failures_and_reruns(
    spark, receipts, taxonomy, tmp_path
):
    store = ProfileStore(spark, str(tmp_path))
    new_taxonomy = build_taxonomy(spark, [*CATALOG, "a,Y", "c,Z"])
    store.build(receipts, taxonomy)
    with pytest.raises(ReceiptsChangedError):
        store.restate(receipts.where("receipt_id > 0"), new_taxonomy)
    with inject_row_loss("aislewise.jobs.profiles.refiled_counts", "category_id = 2"):
        with pytest.raises(ReconciliationError, match="customer 7 would change by -1"):
            store.restate(receipts, new_taxonomy)
    with fail_on_write(1), pytest.raises(Outage):
        store.restate(receipts, new_taxonomy)
    for _ in range(2):
        class_profiles = store.restate(receipts, new_taxonomy).where("level = 'class'")
        counts = rows(class_profiles, "customer_id", "category_id", "item_count")
        assert counts == [(7, 1, 3), (7, 2, 1), (8, -1, 1), (8, 1, 1)]
    assert store.profiles.notes()["taxonomy"] == new_taxonomy.fingerprint()
