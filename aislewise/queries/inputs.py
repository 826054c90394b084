"""Access to the input tables in a data directory, and preprocessing shared by most queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.catalog import catalog_entries
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.recommender import Recommender
from aislewise.plans.sales import Sales
from aislewise.sources.tables import as_lines, read_input
from aislewise.sources.text import write_lines
from aislewise.storage.scratch import new_folder


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, name, f"{self.data_dir}/{name}.parquet")

    def catalog(self) -> DataFrame:
        return as_lines(self.table("catalog_lines"))

    def catalog_edits(self) -> DataFrame:
        return as_lines(self.table("catalog_updates"), order="update_id")

    def as_text_files(self, name: str) -> str:
        """Export a line table as text to a scratch directory and return the output path."""
        path = f"{new_folder(self.spark)}/{name}"
        write_lines(as_lines(self.table(name)), path)
        return path

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_entries(catalog_entries(self.catalog()))

    def sales(self, store: bool = False, keep: Sequence[str] = ()) -> Sales:
        return Sales.from_receipts(self.table("receipts"), self.taxonomy, store, keep)

    def sales_around(self, split_date: str, store: bool = False) -> tuple[Sales, Sales]:
        return Sales.around(self.table("receipts"), self.taxonomy, split_date, store)

    def vectors(self) -> DataFrame:
        return self.sales().subclass_vectors()

    def recommender(self) -> Recommender:
        return Recommender.train(self.sales(store=True))
