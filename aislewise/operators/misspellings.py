"""Match misspelled names to products using an exact edit-distance similarity join.

Each product name is split into a fixed number of pieces. ``k`` edits affect at most ``k`` of them,
so the others appear unchanged in the misspelling, shifted by at most ``k`` positions. A *signature*
is a hash of those remaining pieces. A product has one for each combination of ``k`` omitted pieces,
and a query has one for each combination and set of shifts. Signatures act as blocking keys: only
strings that share one, and therefore most of their characters, are compared. A common word alone
generates no candidates, and a long name produces no more rows than a short one.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import accumulate, combinations, product
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import aggregate
from aislewise.operators.taxonomy import Taxonomy
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import SizedFrame, with_size_bound, measured
from aislewise.scaling.threads import run_concurrently
from aislewise.storage.scratch import materialize

_PADDING = "".join(map(chr, range(0x21)))


def normalize_text(column: str) -> Column:
    """Normalize text to Unicode NFKC, then uppercase and trim it. Values must not be null."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        normalized = (unicodedata.normalize("NFKC", text) for text in texts.to_pylist())
        return pa.array(
            [text.upper().strip(_PADDING) for text in normalized], pa.string()
        )

    return F.arrow_udf(normalize_batch, "string")(column)


def nearest_products(
    names: DataFrame, taxonomy: Taxonomy, max_distance: int = 2, num_pieces: int = 8
) -> DataFrame:
    """Match each row's ``name`` to the products within ``max_distance`` edits after normalization.

    Adds ``candidate_count``, the number of matches, and the nearest match's ``product_id``,
    ``product``, ``subclass_id`` and ``distance`` (null if unmatched). Ties go to the lower id. An
    edit inserts, deletes or replaces one code point. A higher ``num_pieces`` means more signatures
    and fewer comparisons, which suits larger catalogs; the result is the same.
    """
    if not 0 <= max_distance < num_pieces:
        raise ValueError("there must be more pieces than edits")

    def normalize_names() -> tuple[DataFrame, SizedFrame]:
        queries = materialize(names.withColumn("text", normalize_text("name")))
        texts = (
            queries.select("text")
            .distinct()
            .withColumn("id", F.monotonically_increasing_id())
        )
        return queries, measured(texts)

    def normalize_products() -> SizedFrame:
        product_names = aggregate(
            taxonomy.products.frame.withColumn("text", normalize_text("product")),
            ["text"],
            "min(product_id) as id",
            "count(*) as products",
        )
        return measured(product_names)

    (queries, texts), product_names = run_concurrently(
        names.sparkSession, normalize_names, normalize_products
    )
    pairs = materialize(
        _find_candidate_pairs(texts, product_names, max_distance, num_pieces)
    )
    pairs = lookup_join(pairs, texts, ["id"])
    name_lookup = product_names.select(
        "id as product_id", "text as spelling", "products"
    )
    distances = lookup_join(pairs, name_lookup, ["product_id"]).selectExpr(
        "*", f"bigint(levenshtein(text, spelling, {int(max_distance)})) as distance"
    )
    matches = aggregate(
        distances.where("distance >= 0"),
        ["text"],
        "sum(products) as candidate_count",
        "min(struct(distance, product_id)) as nearest",
    ).select("text", "candidate_count", "nearest.*")
    product_details = taxonomy.products.select("product_id", "product", "subclass_id")
    enriched = lookup_join(matches, product_details, ["product_id"], keys_like=pairs)
    return queries.join(enriched, "text", "left").selectExpr(
        *names.columns,
        "coalesce(candidate_count, 0) as candidate_count",
        *product_details.frame.columns,
        "distance",
    )


def _find_candidate_pairs(
    texts: SizedFrame, product_names: SizedFrame, max_edits: int, num_pieces: int
) -> DataFrame:
    """Return ``(id, product_id)`` for the texts and product names that share a signature."""
    index = _signatures(
        product_names.frame, _signature_patterns(max_edits, num_pieces, shift=0)
    )
    index = with_size_bound(
        index.toDF("product_id", "signature"),
        product_names.rows * comb(num_pieces, max_edits),
    )
    probes = _signatures(
        texts.frame, _signature_patterns(max_edits, num_pieces, shift=max_edits)
    )
    return (
        lookup_join(probes, index, ["signature"]).select("id", "product_id").distinct()
    )


def _signature_patterns(
    max_edits: int, num_pieces: int, shift: int
) -> list[tuple[int, ...]]:
    """List the ways to omit ``max_edits`` pieces whose lengths change by at most ``shift`` in total.

    A pattern is a flat tuple: the net length change, followed by the start piece, exclusive end
    piece and offset of each span before, between and after the omitted pieces.
    """
    length_deltas = product(range(-shift, shift + 1), repeat=max_edits)
    shifts = [
        (0, *accumulate(deltas))
        for deltas in length_deltas
        if sum(map(abs, deltas)) <= shift
    ]
    patterns = set()
    for omitted, offsets in product(combinations(range(num_pieces), max_edits), shifts):
        spans = zip((0, *(i + 1 for i in omitted)), (*omitted, num_pieces), offsets)
        canonical_spans = [
            (start, end, offset if start < end else 0) for start, end, offset in spans
        ]
        patterns.add(sum(canonical_spans, (offsets[-1],)))
    return sorted(patterns)


def _signatures(texts: DataFrame, patterns: list[tuple[int, ...]]) -> DataFrame:
    """Compute ``(id, signature)`` for each text and pattern."""
    patterns_expr = f"from_json('{json.dumps(patterns)}', 'array<array<int>>')"
    exploded = texts.selectExpr("id", "text", f"explode({patterns_expr}) as pattern")
    exploded = exploded.selectExpr("*", "length(text) - pattern[0] as original").where(
        "original >= 0"
    )
    hash_inputs = ["original"]
    for i in range(1, len(patterns[0]), 3):
        start, end = (
            f"int(original * pattern[{n}] div {patterns[0][-2]})" for n in (i, i + 1)
        )
        span_expr = f"substr(text, {start} + pattern[{i + 2}] + 1, {end} - {start})"
        hash_inputs += [f"pattern[{i}]", span_expr]
    return exploded.selectExpr("id", f"xxhash64({', '.join(hash_inputs)}) as signature")
