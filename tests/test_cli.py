"""End-to-end CLI tests. The two small text files contain synthetic data."""

import shutil

import pytest

from aislewise.cli import COMMANDS, build_parser, main
from aislewise.plans.segmentation import SegmentModel
from aislewise.queries.matching_sql import DIVERSIFY_CAPPED
from aislewise.storage.tables import Table
from tests.support import assert_frames_equal, rows


@pytest.fixture
def text_files(tmp_path, spark):
    (tmp_path / "baskets.csv").write_text("tea,scone\ntea,scone,jam\ntea\n")
    catalog = "tea, Drinks/Tea\nmate, Drinks/Tea\noops\nscone, Bakery\nbun, Bakery\njam, Spreads\n"
    (tmp_path / "catalog.csv").write_text(catalog)
    return f"--transactions {tmp_path}/baskets.csv --products {tmp_path}/catalog.csv"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and reads one of its output tables."""

    def run_command(command, table):
        assert main(f"{command} --output {tmp_path}/out".split()) == 0
        return Table(spark, f"{tmp_path}/out/{table}").read()

    return run_command


@pytest.fixture
def given(data_dirs):
    table_names = {
        "receipts": "receipts",
        "catalog": "catalog_lines",
        "edits": "catalog_updates",
    }
    return lambda *options: " ".join(
        f"--{option} {data_dirs['awkward']}/{table_names[option]}.parquet"
        for option in options
    )


@pytest.mark.parametrize(
    "options",
    [
        "--colour red",
        "--targ 1",
        "--target x",
        "--support 2",
        "--customers 0",
        "--seed 1.5",
    ],
)
def test_rejects_unknown_and_invalid_options(options):
    with pytest.raises(SystemExit, match="2"):
        main(["recommend-files", *options.split()])


def test_defaults():
    args = build_parser().parse_args(["recommend-files"])
    assert (args.target, args.seed, args.customers) == (0, 1, 100)
    assert (args.support, args.confidence) == (0.04, 0.30)


@pytest.mark.parametrize(
    "command", [handler.__name__.replace("_", "-") for handler in COMMANDS]
)
def test_help(command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])


def test_missing_target_uses_and_reports_fallback_customer(run, text_files, capsys):
    result_df = run(f"recommend-files {text_files}", "target_recommendations")
    assert rows(result_df, "product") == [("bun",), ("mate",)]
    assert set(rows(result_df, "customer_id", "is_fallback")) == {(33, True)}
    stdout = capsys.readouterr().out
    assert "3 of 100 customers" in stdout and "serving 33 instead" in stdout
    assert "recommendations: 2" in stdout


def test_report_for_existing_target(run, text_files):
    report_df = run(f"report-files {text_files} --target 95", "target_report")
    assert rows(report_df, "customer_id", "is_fallback", "product") == [
        (95, False, "mate")
    ]


def test_rules_use_the_given_thresholds(run, text_files):
    rules_df = run(f"rules-files {text_files} --support 0.5 --confidence 0.9", "rules")
    name_pairs = rows(rules_df, "antecedent_name", "consequent_name")
    assert name_pairs == [("Bakery", "Drinks"), ("Bakery", "Tea")]


def test_strict_mode_fails_and_reports_malformed_line(text_files, tmp_path, capsys):
    assert (
        main(f"recommend-files {text_files} --strict --output {tmp_path}/out".split())
        == 1
    )
    assert "line 2 (no_category): 'oops'" in capsys.readouterr().err


def test_recommend_with_caps_and_targets(run, given, runner):
    command = (
        f"recommend {given('receipts', 'catalog')} --per-class 2 --targets 101 200"
    )
    expected = runner.sql(
        f"FROM ({DIVERSIFY_CAPPED}) WHERE customer_id IN (101, 200)", "awkward"
    )
    assert_frames_equal(
        run(command, "recommendations").select(*expected.columns), expected
    )


def test_build_merge_and_use_a_stored_taxonomy(run, given, tmp_path):
    initial_count = run(f"build-taxonomy {given('catalog')}", "subclasses").count()
    assert (
        run(f"merge-taxonomy {given('edits')}", "subclasses").count()
        == initial_count + 2
    )
    command = (
        f"vectors {given('receipts')} --catalog {tmp_path}/out --catalog-format store"
    )
    assert run(command, "vectors").where("tier = 'own'").count() == initial_count + 2


def test_segment_saves_model_and_place_finds_no_new_customers(
    run, given, spark, tmp_path
):
    run(
        f"segment {given('receipts', 'catalog')} --clusters 3 --iterations 4 --seed 2",
        "segments",
    )
    assert len(SegmentModel.load(spark, f"{tmp_path}/out/model").centres) == 3
    assert run(f"place {given('receipts', 'catalog')}", "newcomers").isEmpty()


def test_rules_streamed_from_landing_directory_match_batch_query(
    run, given, data_dirs, tmp_path
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{data_dirs['awkward']}/receipts.parquet", tmp_path / "landing")
    command = (
        f"stream-receipts --keep rules --landing {tmp_path}/landing {given('catalog')}"
    )
    streamed_df = run(command, "rules")
    batch_df = run(
        f"query --name pair_rules --data {data_dirs['awkward']}", "pair_rules"
    )
    assert_frames_equal(streamed_df.select(*batch_df.columns), batch_df)


def test_streamed_and_retested_rules_use_the_given_thresholds(
    run, given, data_dirs, tmp_path
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{data_dirs['awkward']}/receipts.parquet", tmp_path / "landing")
    options = f"{given('catalog')} --support 0.1 --confidence 0.4"
    streamed_df = run(
        f"stream-itemsets --landing {tmp_path}/landing {options}", "itemset_rules"
    )
    assert set(
        rows(streamed_df.selectExpr("support >= 0.1 and confidence >= 0.4"))
    ) == {(True,)}
    command = (
        f"retest {given('receipts')} {options} --levels class --split-day 2025-06-01"
    )
    retested_df = run(command, "retested_rules").selectExpr(
        "level", "confidence >= 0.4"
    )
    assert set(rows(retested_df)) == {("class", True)}


def test_itemsets_and_child_pages_respect_size_limits(run, given):
    itemsets_df = run(
        f"itemsets {given('receipts', 'catalog')} --levels class --max-size 2",
        "itemsets",
    )
    assert {len(itemset) for (itemset,) in rows(itemsets_df, "itemset")} == {1, 2}
    pages_df = run(f"list-children {given('catalog')} --page-size 7", "child_pages")
    assert max(rows(pages_df, "child_count")) == (7,)
