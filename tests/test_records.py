"""Test customer erasure from stored tables, including recovery after a failure."""

from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from aislewise.cli import main
from aislewise.jobs.records import CustomerRecords
from aislewise.queries.inputs import Inputs
from aislewise.queries.profiles_sql import ERASE_CUSTOMERS
from aislewise.scaling.sized import local_frame
from tests.shops import HOUSE_CARD_ID
from tests.support import Outage, to_pandas, assert_frames_equal, fail_on_write

TABLES = ("profiles", "history", "recommendations")


@pytest.fixture
def shop(spark, data_dirs):
    return Inputs(spark, data_dirs["awkward"])


@pytest.fixture
def records(spark, shop, tmp_path):
    customer_records = CustomerRecords(spark, str(tmp_path))
    customer_records.build(shop.table("receipts"), shop.taxonomy)
    return customer_records


def find_house_card_partitions(root):
    files = [file for name in TABLES for file in (root / name).rglob("*.parquet")]
    ids_by_file = {
        file: pq.read_table(file)["customer_id"].to_pylist() for file in files
    }
    return {str(file.parent) for file in files if HOUSE_CARD_ID in ids_by_file[file]}


def test_erasure_completes_after_repeated_failures(
    spark, runner, shop, records, tmp_path
):
    targets = shop.table("target_customers")
    no_targets = local_frame(spark, [], "customer_id long")
    assert len(find_house_card_partitions(tmp_path)) == 3
    for customer_ids, failing_write in [
        (targets, 2),
        (no_targets, 2),
        (no_targets, None),
    ]:
        with fail_on_write(failing_write), (
            pytest.raises(Outage) if failing_write else nullcontext()
        ):
            records.erase(customer_ids)
    assert not find_house_card_partitions(tmp_path)
    assert_frames_equal(records.summary(), runner.sql(ERASE_CUSTOMERS, "awkward"))

    paths_before = set(tmp_path.rglob("*"))
    records.erase(targets)
    assert set(tmp_path.rglob("*")) == paths_before

    snapshots = [to_pandas(getattr(records, name).read()) for name in TABLES]
    records.build(shop.table("receipts"), shop.taxonomy)
    for name, expected in zip(TABLES, snapshots):
        assert_frames_equal(getattr(records, name).read(), expected)


def test_erasure_in_a_later_run_updates_tables_and_reports_stale_files(
    runner, shop, records, tmp_path, capsys
):
    targets_path = f"{shop.data_dir}/target_customers.parquet"
    assert main(["erase", "--cards", targets_path, "--output", str(tmp_path)]) == 1
    reported_paths = capsys.readouterr().err.rpartition("to finish: ")[2].split()
    assert set(reported_paths) == find_house_card_partitions(tmp_path)
    assert_frames_equal(records.summary(), runner.sql(ERASE_CUSTOMERS, "awkward"))
