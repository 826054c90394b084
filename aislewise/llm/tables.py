"""Readers for the corpus Parquet tables and helpers for the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def in_quality_holdout() -> Column:
    """Check whether a document is in the one-third holdout used to evaluate the classifier."""
    return in_fold(1, 3)


def read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(doc_id, label)`` for the quality classifier's training set."""
    labels = read_table(spark, data_dir, "labels").where(~in_quality_holdout())
    return labels.select("doc_id", F.col("quality").alias("label"))
