"""Streaming jobs that ingest raw text: transaction files and catalog updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.catalog import TaxonomyStore
from aislewise.operators.baskets import match_baskets, parse_baskets
from aislewise.operators.taxonomy import Taxonomy
from aislewise.sources.tables import as_lines
from aislewise.storage.tables import Batch, Table
from aislewise.streaming.job import StreamJob


class BasketIngest(StreamJob):
    """Appends each incoming ``line`` to the ``baskets`` table, with its items resolved to ids.

    Identical lines are separate baskets. A basket is identified by ``batch_id`` and ``basket_id``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, taxonomy: Taxonomy
    ) -> None:
        super().__init__(spark, output_dir)
        self.taxonomy = taxonomy.stored()
        self.baskets = Table(spark, f"{output_dir}/baskets")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr("monotonically_increasing_id() as line_no", "line")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        baskets = parse_baskets(batch_df).selectExpr(
            f"{batch.number}L as batch_id", "*"
        )
        self.baskets.append(match_baskets(baskets, self.taxonomy), batch)


class CatalogStream(StreamJob):
    """Merges ``(update_id, line)`` updates into the taxonomy in the job's output directory.

    Each batch writes only changed nodes. The dimension tables are republished when nodes change,
    and on the first batch after startup, since the previous run may have stopped before publishing.
    The highest ``update_id`` wins regardless of arrival order, so no deduplication state is needed.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.store = TaxonomyStore(spark, output_dir)
        self._is_published = False

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        was_published, self._is_published = self._is_published, False
        if self.store.merge(as_lines(batch_df, order="update_id")) or not was_published:
            self.store.publish()
        self._is_published = True
