"""URL filter tests. All URLs defined here are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest

from aislewise.llm.queries import STATIC_URL_RULES, SPAM_WORDS, url_verdicts
from aislewise.llm.url_filter import RuleLimits, classify_urls, learn_rules
from aislewise.scaling.sized import local_frame
from aislewise.storage.scratch import materialize
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    get_sample_dir,
    read_sample_rows,
)

LIMITS = RuleLimits(support=0.01, confidence=0.85)


def parse_url(url):
    rest = (url or "").partition("://")[2]
    host, path, query = re.match(r"([^/?#]*)([^?#]*)([^#]*)", rest).groups()
    return {"host": host.encode().lower().decode(), "path": path, "query": query}


def tokenize_url(url):
    parts = parse_url(url).items()
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall(r"\w+", part.lower())
    }


def find_longest_matching_rule(url):
    host, path, _ = parse_url(url).values()
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in STATIC_URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None))


def generate_labelled_urls(seed, count):
    """Yield labelled URLs, blocking only a "free" host with a "prize" page, with 3% label noise."""
    rng = random.Random(seed)
    for index in range(count):
        site = rng.choice(["free", "news", "shop"])
        page = rng.choice(["prize", "help", "story"])
        is_blocked = ((site, page) == ("free", "prize")) != (rng.random() < 0.03)
        url = f"https://{site}-{rng.choice('abcd')}.test/{page}/{index}?{rng.choice('xy')}"
        yield url, "block" if is_blocked else "allow"


def learn(spark, labels, limits=LIMITS):
    return learn_rules(
        local_frame(spark, labels, "url string, verdict string").coalesce(2), limits
    )


def run_url_filter(spark, urls, learnt_rules_df, static_rules=STATIC_URL_RULES):
    rows = [(n, None, url, "replaced") for n, url in enumerate(urls)]
    static_rules = local_frame(
        spark, static_rules, "host string, path string, verdict string"
    )
    classified_df = classify_urls(
        create_documents_df(spark, rows, "url string, rule string"),
        static_rules,
        learnt_rules_df,
    )
    return sorted(collect_and_validate(classified_df, rows), key=lambda row: row.doc_id)


@pytest.fixture(scope="module")
def learnt(spark):
    labels = list(generate_labelled_urls(1, 2000))
    return materialize(
        learn(spark, [*labels, *labels[:1] * 1000, (labels[0][0], None)])
    )


def assert_rules_match_brute_force(rules_df, labels, min_count):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in labels:
        itemsets = [
            s for n in (1, 2, 3) for s in combinations(sorted(tokenize_url(url)), n)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((terms, verdict) for terms in itemsets)
    candidates = [
        (*rule, n, n / itemset_counts[rule[0]])
        for rule, n in rule_counts.items()
        if n >= min_count
    ]
    candidates = [rule for rule in candidates if rule[3] >= LIMITS.confidence]
    expected = [
        r
        for r in candidates
        if not any(set(s[0]) < set(r[0]) and s[3] >= r[3] for s in candidates)
    ]
    actual = [
        (tuple(r.terms), r.verdict, r.urls, r.confidence) for r in rules_df.collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_learnt_rules_match_brute_force(learnt):
    assert_rules_match_brute_force(learnt, generate_labelled_urls(1, 2000), 20)


@pytest.mark.parametrize("mined_tokens", [0, 6])
def test_finds_all_rules_with_long_urls_and_co_occurring_tokens(spark, mined_tokens):
    rng, labels = random.Random(3), []
    for url, verdict in generate_labelled_urls(3, 400):
        url = url.replace("free", "free.gratis").replace("prize", "prize/won")
        labels.append(
            (url + "".join(f"&k{n}" for n in range(12) if rng.random() < 0.15), verdict)
        )
    # This rule reaches minimum support only when short and long URLs are counted together, and
    # falls below minimum confidence on the short URLs alone.
    long_query = "&".join(f"k{n}" for n in range(12))
    labels += [(f"x://split/s{n}?{long_query * (n % 2)}", "block") for n in range(10)]
    labels += [("x://split/other", "allow")]
    rules_df = materialize(
        learn(spark, labels, replace(LIMITS, mined_tokens=mined_tokens))
    )
    assert_rules_match_brute_force(rules_df, labels, 10)
    antecedents = [rule.terms for rule in rules_df.collect()]
    assert ["host:split"] in antecedents and ["host:gratis", "path:won"] in antecedents


def test_best_matching_rule_is_applied_and_accurate_on_held_out_labels(spark, learnt):
    rules = [
        (r.confidence, r.urls, r.verdict, " ".join(r.terms)) for r in learnt.collect()
    ]
    urls, labels = zip(*generate_labelled_urls(2, 500))
    predictions = run_url_filter(spark, urls, learnt, [])
    for row in predictions:
        matching_rules = [
            rule for rule in rules if set(rule[3].split()) <= tokenize_url(row.url)
        ]
        assert (row.verdict, row.learnt_rule) == max(matching_rules)[2:]
    assert sum(
        row.verdict == label for row, label in zip(predictions, labels)
    ) >= 0.95 * len(labels)


def test_static_rules_take_precedence_including_for_edge_case_urls(any_scale, learnt):
    urls = [
        *(None, None, "", "example.net/", "://", "http://example.net", "http://net/"),
        *("HTTP://WWW.Example.NET/en/A?u=http://b.com/de/", "http://É.example.net/EN/"),
        *(
            "http://myexample.net/en/",
            "http://a.example.com/de/#x",
            "http://example.com?/de/",
        ),
        *(
            "http://example.com:80/de/",
            "x://free.org/fr/prize\n",
            "x://free.org/de/prize",
        ),
        f"http://{'a.' * 50_000}net/{'/'.join(map(str, range(500)))}",
    ]
    for row in run_url_filter(any_scale, urls, materialize(learnt, session=any_scale)):
        rule, verdict = find_longest_matching_rule(row.url)
        assert [row.host, row.path, row.rule] == [*parse_url(row.url).values()][:2] + [
            rule
        ]
        assert row.verdict == (verdict or ("block" if "prize" in row.path else "allow"))


def test_hundreds_of_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"w{n}" for n in range(300))
    labels = [(f"x://h{n}/{path}", "block" if n else "allow") for n in range(21)]
    actual = [
        (rule.terms, rule.token, rule.urls) for rule in learn(spark, labels).collect()
    ]
    assert sorted(actual) == sorted(
        ([f"path:w{n}"], f"path:w{n}", 20) for n in range(300)
    )


def test_learns_from_and_classifies_urls_with_100k_tokens(spark, learnt):
    padding = "/".join(f"p{n}" for n in range(100_000))
    urls = [f"x://{site}.test/{padding}/prize" for site in ("free", "free", "news")]
    assert [row.verdict for row in run_url_filter(spark, urls, learnt)] == [
        "block",
        "block",
        "allow",
    ]

    labels = [(urls[0], "block"), *((f"x://free/q{n}", "block") for n in range(9))]
    assert [(rule.terms, rule.urls) for rule in learn(spark, labels).collect()] == [
        (["host:free"], 10)
    ]


def test_empty_labels_and_pages_return_no_verdicts(spark):
    assert run_url_filter(spark, [], learn(spark, [])) == []


def test_report_classifies_sample_pages(spark):
    rows_by_page_id = {
        row.page_id: row
        for row in url_verdicts(spark, get_sample_dir("sf0.1")).collect()
    }
    pages = read_sample_rows("pages", "page_id", "url", scale="sf0.1")
    assert len(rows_by_page_id) == len(pages)
    for page_id, url in pages:
        rule, verdict = find_longest_matching_rule(url)
        is_spam = any(f"host:{word}" in tokenize_url(url) for word in SPAM_WORDS)
        assert rows_by_page_id[page_id].rule == rule
        assert rows_by_page_id[page_id].verdict == (
            verdict or ("block" if is_spam else "allow")
        )
