"""Helpers for running Spark queries and comparing them with expected results from DuckDB."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.catalog import catalog_entries
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.sales import Sales
from aislewise.queries.index import all_queries
from aislewise.scaling.limits import BROADCAST_BYTES, SINGLE_TASK_ROWS
from aislewise.scaling.sized import local_frame
from aislewise.sources.tables import SCHEMAS
from aislewise.storage.files import SharedPath

LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    SINGLE_TASK_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


class QueryRunner:
    """Runs each named query once per dataset, concurrently because small queries mostly wait."""

    def __init__(self, spark: SparkSession, data_dirs: Mapping[str, str]) -> None:
        self._spark = spark
        self._data_dirs = data_dirs
        self._pool = ThreadPoolExecutor(4)
        self._runs: dict[tuple, Future] = {}
        self._sessions = {False: spark, True: create_session(spark, LARGE_SCALE_CONF)}

    def __enter__(self) -> QueryRunner:
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start(self, name: str, data: str, large_scale: bool = False) -> Future:
        def run_query() -> pd.DataFrame:
            query = all_queries()[name]
            session = self._sessions[large_scale]
            return to_pandas(query(session, self._data_dirs[data]))

        if (name, data, large_scale) not in self._runs:
            self._runs[name, data, large_scale] = self._pool.submit(run_query)
        return self._runs[name, data, large_scale]

    def result(self, name: str, data: str, large_scale: bool = False) -> pd.DataFrame:
        return self.start(name, data, large_scale).result()

    def sql(self, statement: str, data: str) -> pd.DataFrame:
        return run_sql(statement, self._data_dirs[data])


def run_sql(statement: str, data_dir: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            ).fetchall()
        return connection.sql(statement).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def assert_frames_equal(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error."""

    def sort_rows(df: pd.DataFrame) -> pd.DataFrame:
        columns_floats_last = sorted(
            df.columns, key=lambda name: df[name].dtype == float
        )
        return df.sort_values(columns_floats_last).reset_index(drop=True)

    pd.testing.assert_frame_equal(
        sort_rows(to_pandas(actual)),
        sort_rows(to_pandas(expected)),
        rtol=1e-13,
        atol=2e-9,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles containing ``column`` when ``df`` was collected."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


class Outage(Exception):
    """A simulated failure injected by a test."""


@contextmanager
def fail_on_write(number: int) -> Iterator[None]:
    """Fail the given table write (1-based) after its data is written but before it commits."""
    write_counter = count(1)
    original_rename = SharedPath.rename

    def failing_rename(source: SharedPath, target: SharedPath) -> None:
        if next(write_counter) == number:
            raise Outage
        original_rename(source, target)

    with patch.object(SharedPath, "rename", failing_rename):
        yield


def create_lines_df(
    spark: SparkSession, lines: Sequence[str], first: int = 0
) -> DataFrame:
    return local_frame(
        spark, list(enumerate(lines, first)), "line_no long, line string"
    )


def build_taxonomy(spark: SparkSession, catalog: Sequence[str]) -> Taxonomy:
    return Taxonomy.from_entries(catalog_entries(create_lines_df(spark, catalog)))


def build_sales(
    spark: SparkSession, catalog: Sequence[str], baskets: Sequence[tuple]
) -> Sales:
    """Build materialized sales from ``(customer_id, product_names)`` pairs."""
    basket_rows = [(basket_id, *basket) for basket_id, basket in enumerate(baskets)]
    baskets_df = local_frame(
        spark, basket_rows, "basket_id long, customer_id long, names array<string>"
    )
    return Sales.from_baskets(baskets_df, build_taxonomy(spark, catalog), store=True)
