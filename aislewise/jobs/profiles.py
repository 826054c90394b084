"""Publish customer profiles and update them incrementally for new months and catalog changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.errors import ReceiptsChangedError, TaxonomyChangedError
from aislewise.functions.sql import aggregate
from aislewise.operators.baskets import explode_item_names
from aislewise.operators.checks import (
    compare_totals,
    require_reconciled,
    require_same_totals,
)
from aislewise.operators.profiles import (
    PROFILE_KEY,
    profiles_from_counts,
    refiled_counts,
    spending_by_level,
)
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import measured, spread
from aislewise.scaling.threads import run_concurrently
from aislewise.sources.tables import as_baskets
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import Batch, KeyedTable, Table, publish

# Identifies a set of receipts by the count and hash of its distinct receipt ids.
_FINGERPRINT = (
    "concat(count(*), ' receipts #', hex(nvl(bit_xor(xxhash64(receipt_id)), 0)))"
)
_MONTH = "trunc(date(posted_at), 'month')"


def publish_profiles(
    receipts: DataFrame,
    taxonomy: Taxonomy,
    folder: str,
    notes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite ``<folder>/profiles`` only if the written rows reconcile with the raw receipts."""
    sales = Sales.from_receipts(_filter_with_customer_id(receipts), taxonomy)
    with scratch_scope():
        customers, _ = run_concurrently(
            receipts.sparkSession,
            lambda: CustomerProfiles.of(sales),
            lambda: sales.raw_totals,
        )
        return publish(
            customers.profiles(),
            f"{folder}/profiles",
            notes,
            check=lambda written: require_reconciled(
                compare_totals(sales.raw_totals, written)
            ),
        )


class ProfileStore:
    """Published profiles that can be restated when the catalog changes.

    The notes of ``profiles`` hold fingerprints of the source receipts and the taxonomy, a snapshot
    of which is also stored. Notes and rows are committed atomically, so no item is recategorized
    twice, no matter where a run is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.profiles = Table(spark, f"{folder}/profiles")

    def build(self, receipts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
        """Build profiles from all receipts and return the published table."""
        return publish_profiles(
            receipts, taxonomy, self._folder, self._record(receipts, taxonomy)
        )

    def restate(self, receipts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
        """Recategorize items that have moved in ``taxonomy`` and return the published profiles.

        ``receipts`` must be the same receipts the profiles were built from.
        """
        stored_profiles = self.profiles.read()
        old_notes = self.profiles.notes()
        new_notes = self._record(receipts, taxonomy)
        if old_notes.get("receipts") != new_notes["receipts"]:
            raise ReceiptsChangedError(
                f"the profiles were built from {old_notes.get('receipts')}, not from {new_notes['receipts']}"
            )
        if old_notes != new_notes:
            items = explode_item_names(
                as_baskets(_filter_with_customer_id(receipts), drop_repeats=False)
            )
            mappings = self._filing(old_notes).read(), self._filing(new_notes).read()
            self.profiles.replace(
                profiles_from_counts(refiled_counts(stored_profiles, items, *mappings)),
                notes=new_notes,
                check=lambda written: require_same_totals(stored_profiles, written),
            )
        return self.profiles.read()

    def _record(self, receipts: DataFrame, taxonomy: Taxonomy) -> dict[str, str]:
        """Snapshot the product-to-category mapping and return the input fingerprints as notes."""
        receipt_ids = _filter_with_customer_id(receipts).select("receipt_id").distinct()
        (receipts_fingerprint,), taxonomy_fingerprint = run_concurrently(
            self._spark,
            receipt_ids.selectExpr(_FINGERPRINT).first,
            taxonomy.fingerprint,
        )
        notes = {"receipts": receipts_fingerprint, "taxonomy": taxonomy_fingerprint}
        if not (snapshot := self._filing(notes)).exists():
            snapshot.replace(
                taxonomy.ids_by_name.frame.select("product", "subclass_id", "class_id")
            )
        return notes

    def _filing(self, notes: Mapping[str, str]) -> Table:
        return Table(self._spark, f"{self._folder}/filings/{notes['taxonomy']}")


class MonthlySpending:
    """Item counts per customer and category, with each posting month merged exactly once.

    The table's notes hold fingerprints of each month's receipts and of the taxonomy used.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        merge_exprs = ["sum(item_count) as item_count", "max(last_batch) as last_batch"]
        location = f"{folder}/monthly_spending"
        self.table = KeyedTable(
            spark, location, PROFILE_KEY, merge_exprs, together=["customer_id"]
        )

    def merge(self, receipts: DataFrame, taxonomy: Taxonomy) -> list[str]:
        """Upsert the ``posted_at`` months not yet merged, oldest first, and return those months.

        All pending months are aggregated in a single pass and then committed one at a time, so a
        restart resumes from the first missing month. Nothing is merged if the taxonomy has
        changed, or if an already merged month arrives again with different receipts.
        """
        dated_receipts = _filter_with_customer_id(receipts).selectExpr(
            "*", f"{_MONTH} as last_batch"
        )
        receipt_ids = dated_receipts.selectExpr(
            "string(last_batch) as month", "receipt_id"
        )
        receipt_ids = spread(receipt_ids, ["receipt_id"], receipts.count()).distinct()
        month_fingerprints, taxonomy_fingerprint = run_concurrently(
            receipts.sparkSession,
            lambda: dict(aggregate(receipt_ids, ["month"], _FINGERPRINT).collect()),
            taxonomy.fingerprint,
        )
        notes = self.table.notes()
        if notes.setdefault("taxonomy", taxonomy_fingerprint) != taxonomy_fingerprint:
            raise TaxonomyChangedError(
                "the stored spending was counted under another taxonomy"
            )
        for month, fingerprint in month_fingerprints.items():
            if notes.get(month, fingerprint) != fingerprint:
                raise ReceiptsChangedError(
                    f"the month of {month} was merged with {notes[month]} but now has {fingerprint}; "
                    "merge all months into a new folder"
                )

        pending_months = sorted(month_fingerprints.keys() - notes.keys())
        batch_cols = ["last_batch"]
        pending_receipts = dated_receipts.where(
            F.expr("string(last_batch)").isin(pending_months)
        )
        sales = Sales.from_receipts(pending_receipts, taxonomy, keep=batch_cols)
        spending = measured(sales.spending(batch_cols), compact=True).spread(
            "customer_id"
        )
        counts = materialize(
            spending_by_level(spending, by=batch_cols), partition_by=batch_cols
        )
        counts = counts.selectExpr(*PROFILE_KEY, "item_count", *batch_cols)
        for month in pending_months:
            notes[month] = month_fingerprints[month]
            batch = Batch("monthly merge", len(notes))
            self.table.upsert(
                counts.where(f"last_batch = date '{month}'"), batch, notes
            )
        if not self.table.exists():
            self.table.replace(counts)
        return pending_months


def _filter_with_customer_id(receipts: DataFrame) -> DataFrame:
    return receipts.where("customer_id is not null")
