"""Queries that run the text readers and file-based jobs on text exports of the line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.jobs.files import (
    FileOptions,
    publish_rules,
    read_basket_file,
    read_catalog_file,
    recommend_for_target,
    report_and_recommend,
    report_for_target,
)
from aislewise.operators.taxonomy import PRODUCT_COLUMNS
from aislewise.queries.inputs import Inputs
from aislewise.scaling.threads import run_concurrently
from aislewise.storage.scratch import new_folder


def _export_input_files(spark: SparkSession, data_dir: str) -> FileOptions:
    inputs = Inputs(spark, data_dir)
    transactions_path, products_path = run_concurrently(
        spark,
        lambda: inputs.as_text_files("basket_lines"),
        lambda: inputs.as_text_files("catalog_lines"),
    )
    return FileOptions(transactions_path, products_path, output=new_folder(spark))


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer's ranked recommendations from the transactions and product files."""
    return recommend_for_target(spark, _export_input_files(spark, data_dir)).rows


def customer_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unpurchased products in a customer's top five subclasses from the input files."""
    return report_for_target(spark, _export_input_files(spark, data_dir)).rows


def full_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer's report, recommendations and a summary in one pass over the input files."""
    report, recommendations = report_and_recommend(
        spark, _export_input_files(spark, data_dir)
    )
    common_cols = ["customer_id", "is_fallback", "rank", *PRODUCT_COLUMNS]
    sections = report.rows.selectExpr(
        "'report' as section", *common_cols, "normalized as score"
    ).union(
        recommendations.rows.selectExpr("'recommendation'", *common_cols, "similarity")
    )
    summary = {
        "customer_count": F.lit(report.target.active_customers).cast("long"),
        "sample_ids": F.lit(report.target.sample_ids).cast("string"),
    }
    return sections.withColumns(summary)


def rules_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return class and subclass rules, with category names, from the input files."""
    return publish_rules(spark, _export_input_files(spark, data_dir))


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the transactions file into a numbered basket of trimmed item names."""
    path = Inputs(spark, data_dir).as_text_files("basket_lines")
    return read_basket_file(spark, path).selectExpr(
        "basket_id",
        "bigint(size(names)) as basket_size",
        "array_join(names, ',') as items",
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line of the product file into product, path, class and subclass."""
    path = Inputs(spark, data_dir).as_text_files("catalog_lines")
    return read_catalog_file(spark, path, output=new_folder(spark)).selectExpr(
        "line_no",
        "product",
        "array_join(path, '/') as path",
        "bigint(size(path)) as depth",
        "class_name",
        "subclass",
    )
