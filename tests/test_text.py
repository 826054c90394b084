"""Tests for line parsing and numbering. The edge-case lines are synthetic."""

from itertools import product

import pytest

from aislewise.errors import MalformedCatalogError
from aislewise.operators.baskets import (
    count_items_per_line,
    parse_baskets,
    with_assigned_customer,
)
from aislewise.operators.catalog import (
    catalog_entries,
    malformed_lines,
    require_well_formed,
)
from aislewise.settings import Assignment
from aislewise.sources.text import read_lines, write_lines
from tests.support import create_lines_df, rows, create_session

PADDING = "".join(map(chr, range(33)))
ALL_SHORT_LINES = [
    "".join(chars) for n in range(7) for chars in product("é,/ \x00", repeat=n)
]


def cut(text: str, separator: str) -> list[str]:
    fields = text.strip(PADDING).split(separator)
    while text.strip(PADDING) and fields and not fields[-1]:
        fields.pop()
    return [field.strip(PADDING) for field in fields]


@pytest.mark.parametrize(
    ("line", "names"),
    [
        ("a,b,", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        ("a, ,", ["a", ""]),
        ("", [""]),
        (",,", []),
        ('"a,b"', ['"a', 'b"']),
        ("\ta/b \x1f,\u00a0c,d\u0085", ["a/b", "\u00a0c", "d\u0085"]),
    ],
)
def test_parses_basket_line(spark, line, names):
    assert rows(parse_baskets(create_lines_df(spark, [line]))) == [(0, names)]


def test_every_short_basket_line_matches_reference_parser(spark):
    lines_df = create_lines_df(spark, ALL_SHORT_LINES).repartition(4)
    expected = [cut(line, ",") for line in ALL_SHORT_LINES]
    assert rows(parse_baskets(lines_df)) == list(enumerate(expected))
    assert rows(count_items_per_line(lines_df)) == sorted(
        (len(names),) for names in expected
    )


def test_every_short_catalog_line_is_parsed_or_rejected(spark):
    expected_entries, expected_rejects = [], []
    for line_no, line in enumerate(ALL_SHORT_LINES):
        fields = cut(line, ",")
        if len(fields) < 2:
            expected_rejects.append((line_no, line, "no_category"))
        elif path := cut(fields[1], "/"):
            expected_entries.append((line_no, fields[0], path, path[0], path[:2][-1]))
        else:
            expected_rejects.append((line_no, line, "empty_path"))
    lines_df = create_lines_df(spark, ALL_SHORT_LINES).repartition(4)
    assert rows(catalog_entries(lines_df)) == expected_entries
    assert rows(malformed_lines(lines_df)) == expected_rejects


def test_strict_validation_reports_first_malformed_line(spark):
    require_well_formed(create_lines_df(spark, ["a, X"]))
    with pytest.raises(MalformedCatalogError, match=r"line 1 \(empty_path\): 'b, /'"):
        require_well_formed(create_lines_df(spark, ["a, X", "b, /", "c"]))


@pytest.mark.parametrize("split_bytes", [300, 5000, 1 << 20])
def test_line_numbers_do_not_depend_on_input_splits(spark, tmp_path, split_bytes):
    lines = [f"{n},{'ü' * (n % 37)}" if n % 11 else "" for n in range(400)]
    lines[90] = "longer than a split " * 50
    for filename, file_lines in {
        "a.txt": lines[:20],
        "b.txt": lines[20:390],
        "c.txt": lines[390:],
    }.items():
        (tmp_path / filename).write_text(
            "".join(f"{line}\n" for line in file_lines), encoding="utf-8"
        )
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    assert rows(read_lines(create_session(spark, conf), str(tmp_path))) == list(
        enumerate(lines)
    )


def test_write_read_round_trip_preserves_line_order(any_scale, tmp_path):
    lines = ["", *(f' "{n}", \t🌷' * (n % 3) for n in range(500)), ""]
    lines_df = create_lines_df(any_scale, lines).selectExpr(
        "line_no * line_no - 99 as line_no", "line"
    )
    write_lines(lines_df.repartition(5), str(tmp_path / "out"))
    assert rows(read_lines(any_scale, str(tmp_path / "out"))) == list(enumerate(lines))


def test_customers_are_assigned_by_seed_and_position_only(spark):
    def assign_customers(num_partitions, assignment=Assignment()):
        baskets_df = spark.range(5000, numPartitions=num_partitions).toDF("basket_id")
        return [
            customer_id
            for _, customer_id in rows(with_assigned_customer(baskets_df, assignment))
        ]

    assert assign_customers(1)[:5] == [76, 33, 95, 4, 25]
    assert (
        assign_customers(1)
        == assign_customers(7)
        != assign_customers(1, Assignment(seed=2))
    )
    assert set(assign_customers(3, Assignment(customers=9))) == set(range(9))
