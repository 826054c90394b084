"""Streaming jobs that incrementally aggregate receipts into stored counts.

The aggregates are order-independent, so late receipts update past counts without special handling
and no receipt is read twice. Shares, factors and rules depend on the complete counts and are
derived from them on demand.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewise.errors import TaxonomyChangedError
from aislewise.functions.sql import aggregate
from aislewise.operators.baskets import aggregate_demand, member_sets_by_level
from aislewise.operators.matching import BOUGHT_MASK_AGG, BOUGHT_MASK_MERGE
from aislewise.operators.profiles import aggregate_spending
from aislewise.operators.rules import PAIR_KEY, count_pairs, rules_from_counts
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.recommender import Recommender, scorer_from_rules
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import measured
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import Caps, Mining
from aislewise.sources.tables import as_baskets
from aislewise.storage.files import SharedPath
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import Batch, KeyedTable, Table
from aislewise.streaming.job import StreamJob


class ReceiptJob(StreamJob):
    """Base class for jobs that process deduplicated receipts matched against a taxonomy.

    Stored counts are only valid for the taxonomy ids they were computed with, so a job with
    ``keeps_counts`` set cannot resume with a different taxonomy.
    """

    identity = "receipt_id"
    keeps_counts = True
    # Receipt columns to pass through, and whether to materialize the sales for multiple reads.
    keep: tuple[str, ...] = ()
    store_sales = False

    def __init__(
        self, spark: SparkSession, output_dir: str, taxonomy: Taxonomy
    ) -> None:
        super().__init__(spark, output_dir)
        self.taxonomy = taxonomy.stored()
        if self.keeps_counts:
            self._bind_folder_to_taxonomy()

    def _bind_folder_to_taxonomy(self) -> None:
        marker_dir = SharedPath(self.spark, f"{self.folder}/taxonomy_fingerprint")
        fingerprint = self.taxonomy.fingerprint()
        if not marker_dir.names():
            (marker_dir / fingerprint).create_file("")
        if marker_dir.names() != [fingerprint]:
            raise TaxonomyChangedError(
                f"{self.folder} was filled under another taxonomy; backfill a new folder instead"
            )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, pruning unused columns because deduplication shuffles every receipt."""
        projected = (
            stream
            if self.keep
            else stream.select("receipt_id", "customer_id", "products")
        )
        return super().start(projected, **trigger)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        baskets = as_baskets(batch_df, self.keep, drop_repeats=False)
        self.add(Sales.from_baskets(baskets, self.taxonomy, self.store_sales), batch)

    @abstractmethod
    def add(self, sales: Sales, batch: Batch) -> None:
        """Update the job's tables with the new ``sales``."""


class SpendingCounts(KeyedTable):
    """Cumulative spending per customer and subclass."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        keys = ["customer_id", "subclass_id", "class_id"]
        merge_exprs = ["sum(item_count) as item_count", BOUGHT_MASK_MERGE]
        super().__init__(
            spark, f"{output_dir}/spending", keys, merge_exprs, together=["customer_id"]
        )

    def add(self, sales: Sales, batch: Batch) -> None:
        self.upsert(sales.spending(also=[BOUGHT_MASK_AGG]), batch)


class PurchaseCounts(KeyedTable):
    """Purchase counts per customer and known product, with products keyed by subclass and slot."""

    _KEY = ("customer_id", "subclass_id", "slot")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(
            spark,
            f"{output_dir}/purchases",
            self._KEY,
            ["sum(item_count) as item_count"],
        )

    def add(self, sales: Sales, batch: Batch) -> None:
        # Pre-aggregate only the first part, which is read unmerged. Later parts are merged on read.
        if self.exists():
            counts = sales.purchases().selectExpr("*", "1L as item_count")
        else:
            counts = aggregate_spending(
                sales.purchases(), by=["slot"], sizes=sales.rough_sizes
            )
        self.upsert(counts.select(*self._KEY, "item_count"), batch)


class PairCounts(KeyedTable):
    """Cumulative co-occurrence counts. Infrequent pairs are retained, as they may become frequent."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        merge_exprs = ["sum(basket_count) as basket_count"]
        super().__init__(spark, f"{output_dir}/pair_counts", PAIR_KEY, merge_exprs)

    def add(self, sales: Sales, batch: Batch) -> None:
        self.upsert(count_pairs(member_sets_by_level(sales.baskets)), batch)

    def rules(self, mining: Mining) -> DataFrame:
        return rules_from_counts(measured(self.read()), mining.by_level())


class ProfileStream(ReceiptJob):
    """Maintains the ``spending`` table, from which customer profiles are derived on demand."""

    def __init__(
        self, spark: SparkSession, output_dir: str, taxonomy: Taxonomy
    ) -> None:
        super().__init__(spark, output_dir, taxonomy)
        self.spending = SpendingCounts(spark, output_dir)

    def add(self, sales: Sales, batch: Batch) -> None:
        self.spending.add(sales, batch)

    def profiles(self) -> DataFrame:
        return CustomerProfiles.from_spending(self.spending.read()).profiles()


class HistoryStream(ReceiptJob):
    """Maintains the receipt count and earliest receipt per customer and product."""

    keep = ("bought_at",)
    _KEY = ("customer_id", "product_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, taxonomy: Taxonomy
    ) -> None:
        super().__init__(spark, output_dir, taxonomy)
        merge_exprs = [
            "sum(receipt_count) as receipt_count",
            "min(earliest) as earliest",
        ]
        self.table = KeyedTable(spark, f"{output_dir}/history", self._KEY, merge_exprs)

    def add(self, sales: Sales, batch: Batch) -> None:
        updates = aggregate(
            sales.purchases(),
            self._KEY,
            "count(distinct basket_id) as receipt_count",
            "min(struct(bought_at is null as undated, bought_at, basket_id)) as earliest",
        )
        self.table.upsert(updates, batch)

    def history(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self._KEY, "receipt_count", "earliest.basket_id as first_receipt_id"
        )


class DemandStream(ReceiptJob):
    """Maintains ``daily_demand``: item and basket counts per class and purchase date."""

    keep = ("date(bought_at) as bought_on",)
    _KEY = ("bought_on", "class_id")

    def __init__(
        self, spark: SparkSession, output_dir: str, taxonomy: Taxonomy
    ) -> None:
        super().__init__(spark, output_dir, taxonomy)
        merge_exprs = [
            "sum(item_count) as item_count",
            "sum(basket_count) as basket_count",
        ]
        self.daily_demand = KeyedTable(
            spark, f"{output_dir}/daily_demand", self._KEY, merge_exprs
        )

    def add(self, sales: Sales, batch: Batch) -> None:
        dated_items = sales.items.where("bought_on is not null")
        self.daily_demand.upsert(aggregate_demand(dated_items, self._KEY), batch)


class RuleStream(ReceiptJob):
    """Publishes the class and subclass ``rules`` over all receipts so far, after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        taxonomy: Taxonomy,
        mining: Mining = Mining(),
    ) -> None:
        super().__init__(spark, output_dir, taxonomy)
        self.mining = mining
        self.pair_counts = PairCounts(spark, output_dir)
        self.rules = Table(spark, f"{output_dir}/rules")

    def add(self, sales: Sales, batch: Batch) -> None:
        self.pair_counts.add(sales, batch)
        self.rules.replace(self.pair_counts.rules(self.mining), batch)


class RecommendationStream(ReceiptJob):
    """Maintains spending, purchase and pair counts, and republishes ``recommendations``.

    Any receipt changes the averages and may add or remove a rule, so a refresh rescores all
    customers regardless of batch size. ``refresh_every`` sets the refresh interval in batches.
    """

    store_sales = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        taxonomy: Taxonomy,
        mining: Mining = Mining(),
        caps: Caps = Caps(),
        refresh_every: int = 1,
    ) -> None:
        super().__init__(spark, output_dir, taxonomy)
        self.mining = mining
        self.caps = caps
        self.refresh_every = refresh_every
        self.spending = SpendingCounts(spark, output_dir)
        self.pair_counts = PairCounts(spark, output_dir)
        self.purchases = PurchaseCounts(spark, output_dir)
        self.recommendations = Table(spark, f"{output_dir}/recommendations")

    def add(self, sales: Sales, batch: Batch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.spending.add(sales, batch),
            lambda: self.pair_counts.add(sales, batch),
            lambda: self.purchases.add(sales, batch),
        )
        if batch.number % self.refresh_every == 0:
            self._refresh(batch)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then publish up-to-date recommendations."""
        super().catch_up(stream)
        for latest_batch in self.spending.batches():
            with scratch_scope():
                self._refresh(latest_batch)

    def _refresh(self, batch: Batch) -> None:
        if self.recommendations.has(batch):
            return
        customers, scorer = run_concurrently(
            self.spark,
            lambda: CustomerProfiles.from_spending(self.spending.read()),
            lambda: scorer_from_rules(
                self.taxonomy, self.pair_counts.rules(self.mining)
            ),
        )
        recommender = Recommender(
            self.taxonomy, customers, self.purchases.unmerged(), scorer
        )
        self.recommendations.replace(recommender.recommend(self.caps), batch)
