"""Suggest subclasses for uncategorized products based on the words in their names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.functions.ranking import order_by_score_desc, top_n
from aislewise.functions.sql import aggregate
from aislewise.operators.taxonomy import Taxonomy
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import measured

UNCATEGORIZED = "?"


def suggest_subclasses(taxonomy: Taxonomy) -> DataFrame:
    """Return the highest-scoring subclass for each uncategorized product.

    The output columns are ``(product_id, product, subclass_id, subclass, class_name, score)``.

    A word's vote for a subclass is the fraction of categorized products containing that word that
    belong to the subclass. The score is the mean vote over the words in the name. Products with no
    known words get nulls. Joining to counts per word and subclass avoids a product self-join.
    """
    products = taxonomy.products.frame.selectExpr(
        "*", "array_distinct(array_remove(split(product, ' '), '')) as words"
    )
    uncategorized = products.where(products.subclass == UNCATEGORIZED)
    categorized = products.where(products.subclass != UNCATEGORIZED)
    labeled_words = categorized.selectExpr("explode(words) as word", "subclass_id")
    votes = aggregate(labeled_words, labeled_words.columns, "count(*) as n").selectExpr(
        *labeled_words.columns, "n / sum(n) over (partition by word) as vote"
    )
    query_words = uncategorized.selectExpr(
        "product_id", "size(words) as voters", "explode(words) as word"
    )
    scores = aggregate(
        lookup_join(query_words, measured(votes), ["word"]),
        ["product_id", "subclass_id"],
        "sum(vote) / max(voters) as score",
    )
    top_scores = top_n(
        scores, ["product_id"], order_by_score_desc("score", "subclass_id"), 1
    )
    suggestions = lookup_join(top_scores, taxonomy.subclasses, ["subclass_id"])
    suggestions = suggestions.select(
        "product_id", "subclass_id", "subclass", "class_name", "score"
    )
    return uncategorized.select("product_id", "product").join(
        suggestions, "product_id", "left"
    )
