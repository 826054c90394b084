"""Test recommender tuning against a reference SQL backtest for each threshold pair."""

from threading import get_ident
from unittest.mock import patch

import pytest

from aislewise.cli import main
from aislewise.jobs import tuning
from aislewise.operators.evaluation import backtest
from aislewise.operators.matching import CandidateIndex
from aislewise.queries.inputs import Inputs
from aislewise.queries.matching_sql import RECOMMEND, RECOMMENDATION_BACKTEST
from aislewise.settings import Thresholds
from aislewise.storage.tables import Table
from tests.support import rows


def substitute_thresholds(statement, trial):
    thresholds_sql = f"{trial.support_permille}e-3, {trial.confidence_percent}e-2"
    assert "4e-2, 30e-2" in statement
    return statement.replace("4e-2, 30e-2", thresholds_sql)


def test_backtests_all_threshold_pairs_and_publishes_best(runner):
    trials = list(runner.result("recommender_tuning", "awkward").itertuples())
    assert len(trials) == 9 and len({trial.hits for trial in trials}) > 1
    for trial in trials:
        backtest_df = runner.sql(
            substitute_thresholds(RECOMMENDATION_BACKTEST, trial), "awkward"
        )
        expected = backtest_df.set_index("k").loc[
            5, ["recommended", "hits", "hit_rate"]
        ]
        assert [trial.recommended, trial.hits, trial.hit_rate] == expected.tolist()

    best = max(trials, key=lambda t: (t.hits, t.support_permille, t.confidence_percent))
    assert [t for t in trials if t.is_chosen] == [best]
    assert [t for t in trials if t.published_count >= 0] == [best]
    expected_df = runner.sql(substitute_thresholds(RECOMMEND, best), "awkward")
    assert best.published_count == len(expected_df)
    assert best.published_similarity == pytest.approx(expected_df.similarity.mean())


def test_selects_and_records_strictest_thresholds_when_no_hits(
    spark, data_dirs, tmp_path, capsys
):
    data = data_dirs["empty"]
    input_args = (
        f"--receipts {data}/receipts.parquet --catalog {data}/catalog_lines.parquet"
    )
    grid_args = "--supports 0.2 0.1 --confidences 0.5 --split-day 2025-03-01 --k 3"
    assert main(f"tune {input_args} {grid_args} --output {tmp_path}".split()) == 0
    assert rows(Table(spark, f"{tmp_path}/tuning").read()) == [
        (0.1, 0.5, 0, 0, None, False, None, None),
        (0.2, 0.5, 0, 0, None, True, 0, None),
    ]
    assert main(["describe", "--table", f"{tmp_path}/recommendations"]) == 0
    out = capsys.readouterr().out
    assert (
        "note subclass_support: 0.2" in out
        and f"current {tmp_path}/recommendations" in out
    )


def test_trials_share_candidate_index_and_run_sequentially(spark, data_dirs, tmp_path):
    inputs = Inputs(spark, data_dirs["awkward"])
    thread_ids = []
    receipts = inputs.table("receipts")
    grid = [Thresholds(0.1, 0.3), Thresholds(0.2, 0.3)]

    def backtest_spy(*args):
        thread_ids.append(get_ident())
        return backtest(*args)

    with patch.object(
        CandidateIndex, "take_stock", wraps=CandidateIndex.take_stock
    ) as index_spy:
        with patch.object(tuning, "backtest", backtest_spy):
            tuning.tune_and_publish(
                receipts, inputs.taxonomy, str(tmp_path), grid, "2025-06-01"
            )
    assert thread_ids == [get_ident()] * 2
    # The candidate index is built once for all backtests and once for publishing.
    assert index_spy.call_count == 2
