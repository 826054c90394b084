"""Shuffle-free product name lookup against a broadcast catalog.

A join requires exploding each basket and then shuffling to regroup its items. This module looks up
names in Arrow batches instead, so baskets stay in their partition. Each distinct name is looked up
once per batch, so popular products are cheap and do not cause skew.

Names are trimmed and then compared byte by byte, as in the join. A null name is an unknown item,
and a null list is an empty basket. Only the names are sent to the Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from aislewise.functions.name_lists import id_sets, item_lists
from aislewise.scaling.sized import SizedFrame
from aislewise.settings import CATEGORY_LEVELS, PRODUCT, UNKNOWN


@dataclass(frozen=True)
class NameIndex:
    """A broadcast catalog index, fetched once per executor and reused across batches and jobs."""

    catalog: Broadcast
    ids: StructType

    @classmethod
    def of(cls, catalog: SizedFrame) -> NameIndex:
        """Index rows of a distinct ``product`` and its ids, which must fit the broadcast limit."""
        if not catalog.fits_broadcast:
            raise ValueError(
                "the catalog exceeds the broadcast limit; join it to the items"
            )
        df = catalog.frame
        id_schema = catalog.frame.drop("product").schema
        table = df.withColumn("product", F.col("product").cast("binary")).toArrow()
        names = pd.Index(table["product"].to_numpy(), dtype=object)
        id_arrays = {
            col: np.insert(table[col], len(names), UNKNOWN) for col in id_schema.names
        }
        return cls(
            df.sparkSession.sparkContext.broadcast((names, id_arrays)), id_schema
        )

    def pack(self, baskets: DataFrame) -> DataFrame:
        """Replace ``names`` with ``items``: the ids of each name in order, or -1 if unknown."""
        items = self._looked_up(item_lists, ArrayType(self.ids))
        return baskets.withColumn("items", items).drop("names")

    def member_sets(self, baskets: DataFrame) -> DataFrame:
        """Replace ``names`` with sorted sets ``class_ids``, ``subclass_ids``, ``product_ids``."""
        ddl = ", ".join(
            f"{level}_ids array<bigint>" for level in (*CATEGORY_LEVELS, PRODUCT)
        )
        matched = baskets.withColumn(
            "names", self._looked_up(id_sets, StructType.fromDDL(ddl))
        )
        return matched.selectExpr("* except (names)", "names.*")

    def _looked_up(
        self, lookup_fn: Callable[..., pa.Array], return_type: DataType
    ) -> Column:
        catalog = self.catalog

        def match_names(baskets: pa.Array) -> pa.Array:
            return lookup_fn(baskets, *catalog.value)

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
        return F.arrow_udf(match_names, return_type).asNondeterministic()("names")
