"""Tune association rule thresholds by backtesting against later purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from aislewise.jobs.recommendations import publish_recommendations
from aislewise.operators.evaluation import backtest
from aislewise.operators.matching import BOUGHT_MASK_AGG, CandidateIndex
from aislewise.operators.rules import rules_from_counts
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.recommender import Recommender, scorer_from_rules
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import local_frame
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import Caps, Mining, Thresholds
from aislewise.storage.scratch import materialize, scratch_scope

_TRIALS = (
    "support double, confidence double, recommended long, hits long, hit_rate double, "
    "is_chosen boolean, published_count long, published_similarity double"
)


def tune_and_publish(
    receipts: DataFrame,
    taxonomy: Taxonomy,
    folder: str,
    candidates: Sequence[Thresholds],
    split_day: date | str,
    k: int = 5,
) -> DataFrame:
    """Backtest the ``candidates``, publish recommendations with the best, and return all trials.

    Selects the candidate with the most hits in the top ``k``, breaking ties by stricter thresholds.
    The selected thresholds are applied to all receipts and recorded in the published table's notes.
    """
    taxonomy = taxonomy.stored()
    with scratch_scope():
        results = _run_backtests(
            receipts, taxonomy, list(dict.fromkeys(candidates)), split_day, k
        )
    best = max(
        results,
        key=lambda candidate: (
            results[candidate].hits,
            candidate.support,
            candidate.confidence,
        ),
    )
    published = publish_recommendations(
        receipts, taxonomy, folder, Mining.uniform(best)
    )
    publish_stats = {
        best: (True, *published.selectExpr("count(*)", "avg(similarity)").first())
    }
    trials = [
        (
            candidate.support,
            candidate.confidence,
            *metrics,
            *publish_stats.get(candidate, (False, None, None)),
        )
        for candidate, metrics in results.items()
    ]
    return local_frame(receipts.sparkSession, trials, _TRIALS)


def _run_backtests(
    receipts: DataFrame,
    taxonomy: Taxonomy,
    candidates: list[Thresholds],
    split_day: date | str,
    k: int,
) -> dict[Thresholds, Row]:
    """Backtest each candidate, reusing the threshold-independent profiles, pair counts and index.

    Candidates run sequentially because the driver holds the broadcasts of all concurrent runs.
    """
    spark = receipts.sparkSession
    train_sales, test_sales = Sales.around(receipts, taxonomy, split_day, store=True)
    min_support_mining = Mining.uniform(
        min(candidates, key=lambda candidate: candidate.support)
    )
    customers, pair_counts, test_purchases = run_concurrently(
        spark,
        lambda: CustomerProfiles.of(train_sales, also=[BOUGHT_MASK_AGG]),
        lambda: train_sales.pair_counts(min_support_mining.by_level()),
        lambda: materialize(
            test_sales.items.select("customer_id", "product_id").dropna().distinct()
        ),
    )
    customers.require_reconciled_with(train_sales)
    train_purchases = train_sales.purchases()
    index = CandidateIndex.take_stock(
        taxonomy, customers.spending, train_purchases, Caps().per_subclass
    )

    @scratch_scope()
    def evaluate(candidate: Thresholds) -> Row:
        rules = rules_from_counts(pair_counts, Mining.uniform(candidate).by_level())
        scorer = scorer_from_rules(taxonomy, rules)
        recommendations = Recommender(
            taxonomy, customers, train_purchases, scorer, index
        ).recommend()
        metrics = backtest(
            recommendations.where(f"rank <= {k}"),
            customers.ids().frame,
            test_purchases,
            [k],
        )
        return metrics.select("recommended", "hits", "hit_rate").first()

    return {candidate: evaluate(candidate) for candidate in candidates}
