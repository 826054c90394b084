"""Test the edit-distance join against a brute-force comparison of all name-product pairs.

All names and misspellings are synthetic test data.
"""

import random
import unicodedata

import pytest

from aislewise.operators.misspellings import nearest_products
from aislewise.queries.baskets_sql import UNKNOWN_ITEMS
from aislewise.queries.catalog_sql import BUILD_TAXONOMY
from aislewise.scaling.sized import local_frame
from tests.support import rows, build_taxonomy

ALPHABET = "abé煎🌷 "


def normalize_text(text):
    return (
        unicodedata.normalize("NFKC", text).upper().strip("".join(map(chr, range(33))))
    )


def is_within_edit_distance(a, b, max_edits):
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def brute_force_fuzzy_match(name, products, max_edits):
    """Return the candidate count and the nearest product's id and edit distance."""
    candidates = [
        (
            next(
                d
                for d in range(max_edits + 1)
                if is_within_edit_distance(
                    normalize_text(name), normalize_text(product), d
                )
            ),
            product_id,
        )
        for product_id, product in enumerate(products)
        if is_within_edit_distance(
            normalize_text(name), normalize_text(product), max_edits
        )
    ]
    return (len(candidates), *reversed(min(candidates, default=(None, None))))


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice([*ALPHABET, "", ""])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def assert_join_matches_brute_force(spark, max_edits, num_segments):
    rng = random.Random(num_segments)
    lengths = [*range(1, 26)] * 5 + [2000]
    products = ["".join(rng.choices(ALPHABET, k=length)).strip() for length in lengths]
    products = list(dict.fromkeys([*products, "straße", "STRASSE", "crème ﬁne"]))
    names = {add_typos(rng, product) for product in products * 4}
    names |= {"", "strasse ", "CRÈME FINE", "x" * 3000}

    names_df = local_frame(spark, list(zip(names)), "name string")
    taxonomy = build_taxonomy(spark, [f"{product}, X" for product in products])
    matches = nearest_products(names_df, taxonomy, max_edits, num_segments)
    assert rows(matches, "name", "candidate_count", "product_id", "distance") == [
        (name, *brute_force_fuzzy_match(name, products, max_edits))
        for name in sorted(names)
    ]


def test_finds_all_products_within_two_edits(any_scale):
    assert_join_matches_brute_force(any_scale, 2, 8)


@pytest.mark.parametrize(("most", "pieces"), [(0, 1), (3, 5)])
def test_other_edit_distances_and_segment_counts(spark, most, pieces):
    assert_join_matches_brute_force(spark, most, pieces)


@pytest.mark.parametrize("data", ["awkward", "empty", "uncatalogued"])
def test_reports_match_and_item_count_for_every_unknown_name(runner, data):
    matches = runner.result("match_unknown_items", data).astype(object)
    matches = matches.where(matches.notna(), None)
    products = list(
        runner.sql(BUILD_TAXONOMY, data).sort_values("product_id")["product"]
    )
    unknown = runner.sql(UNKNOWN_ITEMS, data)
    counts = [sorted(zip(df.name, df.item_count)) for df in (matches, unknown)]
    assert counts[0] == counts[1]
    for row in matches.itertuples():
        match = row.candidate_count, row.product_id, row.distance
        assert match == brute_force_fuzzy_match(row.name, products, 2)
        assert row.product == (
            products[int(row.product_id)] if row.candidate_count else None
        )
