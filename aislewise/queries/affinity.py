"""Queries on the composition of product vectors and the similarity between subclasses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.affinity import audit_tiers, expand_to_products
from aislewise.operators.similarity import nearest_neighbours
from aislewise.queries.inputs import Inputs
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import measured
from aislewise.storage.scratch import materialize

NEIGHBOURS = 5


def subclass_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subclass's siblings and its direct and indirect associations, with weights."""
    return Inputs(spark, data_dir).vectors()


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sparse vector of weights over subclasses."""
    inputs = Inputs(spark, data_dir)
    return expand_to_products(measured(inputs.vectors()), inputs.taxonomy)


def check_vector_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's tier sizes and whether any dimension appears in more than one tier."""
    return audit_tiers(Inputs(spark, data_dir).vectors())


def similar_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each non-empty subclass by vector similarity."""
    inputs = Inputs(spark, data_dir)
    non_empty = inputs.taxonomy.subclass_sizes()
    vectors = materialize(
        lookup_join(inputs.vectors(), non_empty, ["subclass_id"], "left_semi")
    )
    neighbours = nearest_neighbours(vectors, vectors, "subclass_id", NEIGHBOURS)
    return neighbours.withColumnRenamed("neighbour_id", "other_id")
