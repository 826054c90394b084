"""Small test datasets. All names, card numbers and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aislewise.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

HOUSE_CARD_ID = 2**62
NEW_YEAR = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_PRODUCT_COUNTS_BY_CATEGORY = {
    "Dairy/Milk": 150,
    "Dairy/Cheese": 64,
    "Dairy/Butter": 2,
    "Bakery/Bread": 6,
    "Bakery/Cakes": 65,
    "Produce/Fruit": 8,
    "Produce/Herbs": 1,
    "Produce/Roots": 3,
    "Drinks/Tea": 4,
    "Drinks/Juice": 3,
    "Home/Soap": 2,
    "Flowers": 2,
}
_EDGE_CASE_CATALOG_LINES = [
    "",
    "no category",
    "trailing comma,",
    "only slashes, //",
    " \t padded \x1f,  Home / Brushes / Small ,note, ",
    "moved, Seasonal/Gone",
    "moved, Home/Soap",
    "twice, Drinks/Tea",
    "twice, Drinks/Tea/Loose",
    "stray, Lost/Roots",
    "found, Produce/Roots",
    "upper, Drinks/TEA",
    "cola 1,5 l, Drinks/Juice",
    "unsorted, ?",
    "nameless class, /Nameless",
    ", Home/Soap",
    'it\'s "half/half" 煎茶 🌷, Drinks/Tea/',
    "crème, Dairy/Butter",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "\tpadded ",
    "padded\u00a0",
    "PADDED",
    "cre\u0300me",
    "crème",
    'it\'s "half/half" 煎茶 🌷',
    "moved",
    "upper",
    "unsorted",
    "cola 1,5 l",
    "novelty",
    "scale label",
]
_CATALOG_EDITS = [
    "novelty, Drinks/Juice",
    "Bread 0, Bakery/Cakes",
    "broken",
    "gadget, Hardware/Tools",
    "Bread 0, Bakery/Rolls",
    "Tea 1, Pantry/Tea",
    "Milk 3, Dairy/Milk",
    "broken too, /",
    "novelty, Home/Soap",
    "Fruit 2, Produce/Herbs",
    "Fruit 2, Produce/Fruit",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Tables) -> None:
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))


def _make_product_names(category: str) -> list[str]:
    return [
        f"{category.split('/')[-1]} {index}"
        for index in range(_PRODUCT_COUNTS_BY_CATEGORY[category])
    ]


def _generate_basket(rng: random.Random, preference: int) -> list[str | None]:
    categories = list(_PRODUCT_COUNTS_BY_CATEGORY)
    weights = [
        8 if (i - preference) % 6 == 0 else 4 / (1 + i) for i in range(len(categories))
    ]
    sampled_categories = rng.choices(categories, weights, k=rng.randint(1, 5))
    names = [
        rng.choice(_make_product_names(category)[:5]) for category in sampled_categories
    ]
    return names + rng.choices(_EDGE_CASE_NAMES, k=rng.random() < 0.5)


def _generate_receipts(rng: random.Random) -> list[tuple]:
    card_ids = [-7, 0, *range(2**40, 2**40 + 60), None, None, *[HOUSE_CARD_ID] * 30]
    visits = [
        (card_id, _generate_basket(rng, card_id or 0), None)
        for card_id in rng.choices(card_ids, k=600)
    ]
    milk = _make_product_names("Dairy/Milk")
    cheese = _make_product_names("Dairy/Cheese")
    cakes = _make_product_names("Bakery/Cakes")
    june = datetime(2025, 6, 1)
    visits += [
        (
            HOUSE_CARD_ID,
            milk[:70] + milk[71:73] + milk[75:140] + cheese + cakes,
            NEW_YEAR,
        ),
        (101, milk[:63] + cheese[:62] + cakes[:64], NEW_YEAR),
        (102, milk + _make_product_names("Flowers"), NEW_YEAR),
        (103, [], june),
        (103, None, june),
        (104, [None, "scale label"], NEW_YEAR),
        (105, _make_product_names("Flowers"), datetime(2025, 4, 1)),
        (105, ["Tea 0"], datetime(2025, 3, 31, 23, 59, 59)),
        (106, ["Soap 0", "nameless class"], june),
        (107, ["Bread 1", "Bread 1"], datetime(2000, 1, 1)),
        *[
            (card_id, ["Juice 0"] * (1 + card_id % 2), NEW_YEAR)
            for card_id in range(200, 209)
        ],
    ]
    receipts = []
    for index, (card_id, names, fixed_time) in enumerate(visits):
        random_time = NEW_YEAR + timedelta(hours=rng.randrange(181 * 24))
        bought_at = fixed_time or (None if index % 40 == 0 else random_time)
        posted_at = random_time + timedelta(days=rng.choice([0, 0, 0, 25]))
        store_id = rng.choice([1, 1, 2, 3, None]) if index else 9
        receipts.append(
            (2**33 + 3 * index, card_id, store_id, bought_at, posted_at, names)
        )
    return receipts + receipts[::25] + [receipts[7]] * 300


def awkward_shop() -> Tables:
    """Build a dataset with dirty records, skewed card and receipt ids, and fully purchased subclasses."""
    rng = random.Random(1)
    valid_lines = [
        f"{name}, {category}"
        for category in _PRODUCT_COUNTS_BY_CATEGORY
        for name in _make_product_names(category)
    ]
    catalog = _EDGE_CASE_CATALOG_LINES[:2] + valid_lines + _EDGE_CASE_CATALOG_LINES[2:]
    baskets = [
        ",".join(name or "" for name in _generate_basket(rng, n)) for n in range(300)
    ]
    baskets = [
        "",
        ",,",
        "Milk 0,,Tea 0,",
        " Milk 0 , ,",
        '"Milk 0,Tea 0"',
        *baskets,
        "",
    ]
    edits = [
        (50 + n, NEW_YEAR - timedelta(days=n), line)
        for n, line in enumerate(_CATALOG_EDITS)
    ]
    target_ids = [
        HOUSE_CARD_ID,
        HOUSE_CARD_ID,
        None,
        999,
        101,
        102,
        103,
        104,
        200,
        2**40 + 5,
        -7,
    ]
    requests = [
        (request_id, card_id, NEW_YEAR) for request_id, card_id in enumerate(target_ids)
    ]
    part_names = [
        "red bolt",
        "blue bolt",
        "red ring",
        "big old ring",
        "gear",
        "odd ",
        "",
        None,
    ]
    order_lines = [
        (rng.choice([0, rng.randrange(90)]), rng.choice([None, *range(-1, 45)]))
        for _ in range(600)
    ]
    tables = {
        "receipts": _generate_receipts(rng),
        "catalog_lines": [(7 * n * n - 100, line) for n, line in enumerate(catalog)],
        "catalog_updates": edits + edits[1:4],
        "basket_lines": [(2**50 * (n - 150), line) for n, line in enumerate(baskets)],
        "rec_requests": requests + requests[:3],
        "target_customers": list(enumerate(target_ids)),
        "part": [(key, part_names[key % 8 - 1]) for key in range(-1, 40)],
        "orders": [(key, rng.choice([None, *range(15)])) for key in [*range(80), 500]],
        "lineitem": order_lines,
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def empty_shop() -> Tables:
    return {}


def uncatalogued_shop() -> Tables:
    """Build a dataset with sales for two customers and no valid catalog lines."""
    return {
        "receipts": [
            (n, n % 2, 1, datetime(2025, 3 + n, 1), NEW_YEAR, ["x", "y"])
            for n in range(4)
        ],
        "catalog_lines": [(1, "broken")],
        "catalog_updates": [(1, NEW_YEAR, "x, A"), (2, NEW_YEAR, "z, A")],
        "basket_lines": [(1, "x,y")],
        "rec_requests": [(1, 1, NEW_YEAR)],
        "target_customers": [(1, 1)],
        "orders": [(1, 1)],
        "lineitem": [(1, 1)],
    }


SHOP_FACTORIES = {
    "awkward": awkward_shop,
    "empty": empty_shop,
    "uncatalogued": uncatalogued_shop,
}
