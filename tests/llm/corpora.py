"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislewise.scaling.sized import local_frame

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "variant",
        "row",
        "digest",
        "id",
        "size",
        "point",
        "range",
        "more",
        "nearest",
    ),
    *("directory", "good", "words", "first", "_computed", "_attached_doc", "a.b"),
)


def get_sample_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_random_text(
    seed: int, num_words: int, words_per_line: int | None = None
) -> str:
    """Generate a text of random words. Texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä".split()
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(num_words)]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, duplicates, and null or reused ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "Été à Zürich, 東京 🙂\x00 ÉTÉ"),
        (9005, generate_random_text(9005, 60_000, 3)),
        (9006, "x" * 30_000),
        (9007, generate_random_text(9007, 90, 30)),
        (9007, generate_random_text(9007, 90, 30)),
        (9007, generate_random_text(9008, 40)),
        (None, generate_random_text(9009, 70)),
        (None, generate_random_text(9010, 70)),
        (None, None),
        (-(1 << 62), "one"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create ``(doc_id, text, ...)`` in three partitions, with extra columns to test name collisions."""
    df = local_frame(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS}).coalesce(
        3
    )


def collect_and_validate(
    result_df: DataFrame, input_rows: Sequence[tuple] | None = None
) -> list[Row]:
    """Collect the result, asserting it preserves the extra columns and the ids of any ``input_rows``."""
    result_rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in result_rows for name in CONFLICTING_COLUMNS)
    if input_rows is not None:
        assert Counter(row.doc_id for row in result_rows) == Counter(
            row[0] for row in input_rows
        )
    return result_rows
