"""Allow or block URLs using host and path lists, falling back to rules learned from labels.

Each URL is tokenized into a set of terms such as ``host:casino`` or ``path:offer``. Spark's
FP-growth finds itemsets that frequently occur with a label, and those with enough support and
confidence become rules, as in associative classification (Liu, Hsu and Ma, 1998). Rules are indexed
by their rarest token to limit the candidates checked per URL. Very long URLs instead count their
matches in an inverted index of all rule terms. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import aggregate, union_by_name
from aislewise.llm.frames import ascii_lower, left_join_results, digest128
from aislewise.operators.itemsets import grow_frequent_itemsets
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import SizedFrame, local_frame, measured, totals

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = (
    "terms array<string>, verdict string, token string, urls long, confidence double"
)
_URL_PART_GROUPS = {"host": 1, "path": 2, "query": 3}
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# Up to this many tokens, copying the full token array onto each exploded row is cheap enough.
_SHORT_URL_MAX_TOKENS = 256


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds and size limits for rule mining.

    A rule has at most ``max_terms`` tokens. It must correctly classify at least ``min_urls``
    labelled URLs, a fraction ``support`` of all labelled URLs, and a fraction ``confidence`` of
    those it matches.

    Spark's FP-growth enumerates every subset of a frequent URL's tokens. To bound that cost, tokens
    that always co-occur are mined as one item. A URL that still has more than ``mined_tokens``
    frequent items is *wide* and is mined level-wise with DataFrames, up to ``max_terms``.
    ``mined_tokens`` does not affect the resulting rules.
    """

    support: float = 0.002
    confidence: float = 0.9
    min_urls: int = 10
    max_terms: int = 3
    mined_tokens: int = 12


def classify_urls(
    pages: DataFrame, domain_rules: DataFrame, learned_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``learnt_rule`` and ``verdict`` to rows with a ``url``.

    The host runs from the first ``://`` to the next slash, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.

    ``domain_rules`` has rows ``(host, path, verdict)``, each matching a path prefix on that host
    and all its subdomains. The longest match becomes ``rule`` and sets the verdict; ties prefer the
    longer host, then blocking. If none matches, ``learnt_rule`` sets the verdict: the match in
    ``learned_rules`` with the highest confidence, then support. Unmatched URLs are allowed.

    URLs are never truncated. Duplicate rows are each classified, ``domain_rules`` rows containing a
    null are ignored, and any input may be empty.
    """
    join_key = {"url_key": digest128(F.coalesce("url", F.lit("")))}
    parts = {name: url_part(name) for name in ("host", "path")}
    urls = pages.select("url").withColumns(
        {**join_key, **parts, "tokens": url_tokens()}
    )

    ranked_rule = F.struct(
        "confidence", "urls", "verdict", F.array_join("terms", " ").alias("name")
    )
    is_short = F.length("url") <= 2 * _SHORT_URL_MAX_TOKENS
    matches = _match_rules(urls, ["url_key"], is_short, measured(learned_rules))
    matches = matches.select("url_key", ranked_rule.alias("learnt_rule"))
    matches = matches.unionByName(
        _match_domain_rules(urls, domain_rules), allowMissingColumns=True
    )
    best_rule_aggs = [F.max(name).alias(name) for name in ("rule", "learnt_rule")]
    pages_with_rules = left_join_results(
        pages, matches.groupBy("url_key").agg(*best_rule_aggs), join_key, sparse=True
    )
    return pages_with_rules.withColumns(
        {
            **parts,
            "verdict": F.coalesce("rule.verdict", "learnt_rule.verdict", F.lit(ALLOW)),
            "rule": F.col("rule.name"),
            "learnt_rule": F.col("learnt_rule.name"),
        }
    )


def learn_rules(
    labelled_urls: DataFrame, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Learn rules ``(terms, verdict, token, urls, confidence)`` from ``(url, verdict)`` rows.

    ``urls`` counts the URLs the rule classifies correctly, and ``token`` is its rarest term. A rule
    is pruned if one with a proper subset of its terms is at least as confident. Input rows are
    deduplicated, and verdicts other than 'allow' or 'block' are ignored. The result is empty if
    there are no labels.
    """
    valid_labels = (
        labelled_urls.select("url", "verdict")
        .where(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    tokenized = valid_labels.select(
        F.monotonically_increasing_id(), "verdict", url_tokens()
    )
    examples = measured(tokenized.toDF("example", "label", "tokens"))
    min_count = max(1, limits.min_urls, math.ceil(limits.support * examples.rows))

    occurrences = examples.frame.select(
        "example", "label", F.explode("tokens").alias("token")
    )
    tokens = _find_frequent_tokens(occurrences, min_count)
    if not tokens.rows:
        return local_frame(labelled_urls.sparkSession, [], _RULE_SCHEMA)

    canonical_tokens = tokens.where("token = leader")
    candidates = _index_by_rarest_token(
        _mine_candidate_rules(
            lookup_join(occurrences, canonical_tokens, ["token"]), min_count, limits
        ),
        canonical_tokens,
    )
    n_correct = F.count_if(F.col("label") == F.col("verdict"))
    is_short = F.size("tokens") <= _SHORT_URL_MAX_TOKENS
    matches = _match_rules(examples.frame, ["example", "label"], is_short, candidates)
    rule_stats = matches.groupBy("terms", "verdict", "token")
    rule_stats = rule_stats.agg(
        n_correct.alias("urls"), (n_correct / F.count("*")).alias("confidence")
    )
    strong_rules = rule_stats.where(
        (F.col("urls") >= min_count) & (F.col("confidence") >= limits.confidence)
    )
    return _expand_equivalent_tokens(
        _drop_redundant_rules(measured(strong_rules)), tokens, limits.max_terms
    )


def url_part(part_name: str) -> Column:
    """Extract the ``host``, ``path`` or ``query`` from the ``url`` column; never returns null."""
    part = F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PATTERN, _URL_PART_GROUPS[part_name]
    )
    return ascii_lower(part) if part_name == "host" else part


def url_tokens() -> Column:
    """Return the distinct alphanumeric tokens in ``url``, each prefixed with its URL part name."""

    def tokenize_part(part_name: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(url_part(part_name)), F.lit(r"[\p{L}\p{N}]++"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PART_GROUPS)))


def _find_frequent_tokens(occurrences: DataFrame, min_count: int) -> SizedFrame:
    """Return ``(token, uses, leader)`` for tokens that reach ``min_count`` under either label.

    Tokens that occur in exactly the same examples are equivalent and share a canonical token,
    ``leader``.
    """
    max_label_count_expr = (
        f"greatest(count_if(label = '{ALLOW}'), count_if(label = '{BLOCK}')) as leaning"
    )
    fingerprint_expr = "bit_xor(xxhash64(example)) as holders"
    token_stats = aggregate(
        occurrences,
        ["token"],
        "count(*) as uses",
        max_label_count_expr,
        fingerprint_expr,
    )
    # Equivalent tokens all occur within a single URL, which bounds the window partition size.
    canonical_expr = "min(token) over (partition by uses, holders) as leader"
    return measured(
        token_stats.where(F.col("leaning") >= min_count).selectExpr(
            "token", "uses", canonical_expr
        )
    )


def _mine_candidate_rules(
    occurrences: DataFrame, min_count: int, limits: RuleLimits
) -> DataFrame:
    """Return candidates ``(terms, verdict)``, a superset of the rules that meet the limits.

    A rule that correctly classifies more than ``support_slack`` wide examples is found by mining
    those. Any other rule must get its remaining support, and nearly all its confidence, from the
    narrow examples.
    """
    baskets = measured(
        aggregate(occurrences, ["example", "label"], "collect_list(token) as members")
    )
    is_wide = F.size("members") > limits.mined_tokens
    n_wide = baskets.frame.where(is_wide).count()
    support_slack = min(n_wide, min_count // 2)
    n_narrow = baskets.rows - n_wide
    min_narrow_count = min_count - support_slack
    candidates = []
    if n_narrow >= min_narrow_count:
        min_confidence = limits.confidence / (
            1 + (1 - limits.confidence) * support_slack / (min_narrow_count - 0.5)
        )
        # Subtract 0.5 from the count so that rounding cannot raise either threshold.
        fp_growth = FPGrowth(
            minSupport=(min_narrow_count - 0.5) / n_narrow, minConfidence=min_confidence
        )
        candidates.append(
            _mine_narrow(baskets.frame.where(~is_wide), fp_growth, limits.max_terms)
        )
    if n_wide > support_slack:
        candidates.append(
            _mine_wide(
                baskets.frame.where(is_wide), support_slack + 1, limits.max_terms
            )
        )
    return union_by_name(*candidates)


def _mine_narrow(baskets: DataFrame, fp_growth: FPGrowth, max_terms: int) -> DataFrame:
    rules = fp_growth.fit(
        baskets.selectExpr("array_append(members, label) as items")
    ).associationRules
    rules = rules.selectExpr(
        "sort_array(antecedent) as terms", "consequent[0] as verdict"
    )
    return rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.size("terms") <= max_terms)
    )


def _mine_wide(baskets: DataFrame, min_count: int, max_terms: int) -> DataFrame:
    """Mine itemsets level-wise up to ``max_terms``, as Spark's FP-growth cannot cap their size."""
    levels = islice(
        grow_frequent_itemsets(
            baskets.selectExpr("label as level", "members"), min_count
        ),
        max_terms,
    )
    itemsets = union_by_name(*[level.frame for level in levels])
    return itemsets.selectExpr(
        "sort_array(array_append(prefix, member)) terms", "level as verdict"
    )


def _expand_equivalent_tokens(
    rules: DataFrame, tokens: SizedFrame, max_terms: int
) -> DataFrame:
    """Expand each rule over canonical tokens into one rule per combination of equivalent tokens."""
    equivalents = tokens.select("leader", "token as twin")
    substitutions = {
        "terms": F.expr("transform(terms, term -> if(term = leader, twin, term))"),
        "token": F.expr("if(token = leader, twin, token)"),
    }
    for term_index in range(max_terms):
        rules = lookup_join(
            rules.withColumn("leader", F.get("terms", term_index)),
            equivalents,
            ["leader"],
            "left",
        )
        rules = rules.withColumns(substitutions).drop("leader", "twin")
    return rules.withColumn("terms", F.sort_array("terms"))


def _index_by_rarest_token(rules: DataFrame, tokens: SizedFrame) -> SizedFrame:
    terms = measured(rules.withColumn("token", F.explode("terms"))).frame
    rarest_token = F.min_by("token", F.struct("uses", "token")).alias("token")
    return measured(
        lookup_join(terms, tokens, ["token"])
        .groupBy("terms", "verdict")
        .agg(rarest_token)
    )


def _match_rules(
    df: DataFrame, key_cols: list[str], is_short: Column, rules: SizedFrame
) -> DataFrame:
    """Pair each row's ``key_cols`` with the rules whose ``terms`` are all in its ``tokens``."""
    short_matches = _match_by_rarest_term(
        df.where(is_short).select(*key_cols, "tokens"), rules
    )
    long_matches = _match_rules_by_term_count(df.where(~is_short), key_cols, rules)
    return short_matches.drop("tokens").unionByName(long_matches)


def _match_by_rarest_term(df: DataFrame, rules: SizedFrame) -> DataFrame:
    """Match rules via their rarest term. No shuffle, but memory is quadratic in tokens per row."""
    candidates = lookup_join(
        df.withColumn("token", F.explode("tokens")), rules, ["token"]
    )
    return candidates.where("forall(terms, term -> array_contains(tokens, term))")


def _match_rules_by_term_count(
    df: DataFrame, key_cols: list[str], rules: SizedFrame
) -> DataFrame:
    """Match rules by counting terms. Linear in tokens per row, but shuffles the matched tokens."""
    postings = measured(rules.frame.withColumn("term", F.explode("terms")))
    term_matches = lookup_join(
        df.select(*key_cols, F.explode("tokens").alias("term")), postings, ["term"]
    )
    hits = term_matches.groupBy(*key_cols, *rules.frame.columns).agg(
        F.collect_set("term").alias("hit")
    )
    return hits.where("size(hit) = size(array_distinct(terms))").drop("hit")


def _drop_redundant_rules(rules: SizedFrame) -> DataFrame:
    specific_rules = rules.frame.selectExpr(
        "terms as tokens", "verdict as says", "confidence as reached"
    )
    subset_matches = _match_by_rarest_term(specific_rules, rules)
    redundant = subset_matches.where("terms != tokens and confidence >= reached")
    redundant = redundant.selectExpr("tokens as terms", "says as verdict")
    return rules.frame.join(redundant, ["terms", "verdict"], "left_anti")


def _match_domain_rules(urls: DataFrame, domain_rules: DataFrame) -> DataFrame:
    """Return ``(url_key, rule)`` for each matching domain rule by joining on host suffixes."""
    domain = ascii_lower(F.col("host")).alias("domain")
    valid_rules = measured(
        domain_rules.select(domain, F.expr("path as prefix"), "verdict").dropna()
    )
    max_depth = totals(
        valid_rules.frame, "coalesce(max(size(split(domain, '[.]'))), 1) as n"
    )["n"]
    depth_expr = (
        f"explode(sequence(1, least({max_depth}, size(split(host, '[.]'))))) as depth"
    )
    domains = urls.selectExpr("url_key", "host", "path", depth_expr)
    domains = domains.withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
    matches = lookup_join(domains, valid_rules, ["domain"]).where(
        "startswith(path, prefix)"
    )
    rule_name = F.concat("domain", "prefix")
    rank_cols = F.length(rule_name).alias("length"), F.length("domain").alias(
        "host_length"
    )
    return matches.select(
        "url_key",
        F.struct(*rank_cols, "verdict", rule_name.alias("name")).alias("rule"),
    )
