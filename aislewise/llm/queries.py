"""Corpus report queries, each taking a Spark session and a data directory.

Each report applies one operator to a full table and summarizes large outputs, such as token ids
and spans, as counts and digests so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.conversation_repair import repair_conversations, transcript_digests
from aislewise.llm.decontamination import find_contamination
from aislewise.llm.frames import (
    left_join_results,
    document_key,
    text_digest,
    text_or_empty,
)
from aislewise.llm.jaccard_join import jaccard_join
from aislewise.llm.language_model import (
    EncodedCorpus,
    score_documents,
    train_language_model,
)
from aislewise.llm.licenses import scan_licenses
from aislewise.llm.line_dedup import remove_repeated_lines
from aislewise.llm.maxscore import quantize, top_k
from aislewise.llm.periodic_runs import find_periodic_runs
from aislewise.llm.quality import classify_quality, train_quality_model
from aislewise.llm.secret_scan import SecretScanner, find_secrets
from aislewise.llm.sharding import assign_shards, document_size
from aislewise.llm.tables import (
    in_quality_holdout,
    in_fold,
    read_quality_training_labels,
    read_table,
)
from aislewise.llm.tokenization import encode_documents, load_codec
from aislewise.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    learn_rules,
    url_part,
    url_tokens,
)
from aislewise.llm.word_scores import unigram_scores
from aislewise.scaling.sized import local_frame
from aislewise.storage.scratch import materialize

# Manually maintained (host, path, verdict) rules.
STATIC_URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Words that mark a host as a gambling, pharmacy or adult site.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "cialis",
    "pills",
    "viagra",
    "porn",
    "xxx",
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models.

    Both models are trained on 90% of the corpus.
    """
    key_columns = document_key()
    docs = _read_documents(spark, data_dir).withColumn("held_out", in_fold(0, 10))
    corpus = EncodedCorpus.of(docs.withColumns(key_columns), load_codec())
    scored = score_documents(corpus, train_language_model(corpus.where("not held_out")))
    scored = scored.withColumnRenamed("n_tokens", "n_subwords").drop("token_ids")
    baseline = unigram_scores(docs, docs.where("not held_out"))
    return left_join_results(
        scored, baseline, {name: F.col(name) for name in key_columns}
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbors by inner product for every 100th embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("id % 100 = 0"), vectors, k=10).withColumnRenamed(
        "id", "vec_id"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *dimensions,
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(
        materialize(manifest),
        dimensions,
        shards=8,
        size=F.col("size"),
        group=F.col("digest"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) grown_shard",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), load_codec(), "<u4", round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: hit count, matched items and spans to remove."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("removal_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already appear earlier in the corpus."""
    deduplicated = remove_repeated_lines(_read_documents(spark, data_dir))
    runs = _format_spans(F.col("removed_runs"), "start", "end")
    return deduplicated.select(
        "doc_id", "text", "n_removed_lines", runs.alias("removed_runs")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality classifier trained on two thirds of them."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(docs, read_quality_training_labels(spark, data_dir))
    held_out = in_quality_holdout().alias("held_out")
    return classify_quality(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license from its own notice or the nearest one up its directory tree.

    Paths are built from the source, the language and the id split into digit pairs (a pairtree).
    """
    directories = [F.coalesce(name, F.lit("unknown")) for name in ("source", "lang")]
    digit_pairs = F.regexp_extract_all(F.col("doc_id").cast("string"), F.lit("..?"), 0)
    path = F.concat(F.concat_ws("/", *directories, digit_pairs), F.lit(".txt")).alias(
        "path"
    )
    files = read_table(spark, data_dir, "documents").select("doc_id", path, "text")
    return scan_licenses(files, notices_cover_directory=True).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(
        _read_documents(spark, data_dir), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(
            _format_spans(filter_by_kind(*pattern_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the static rules, falling back to learned rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    static_rules = local_frame(
        spark, STATIC_URL_RULES, "host string, path string, verdict string"
    )
    learned_rules = learn_rules(
        _label_urls(pages, read_table(spark, data_dir, "labels"))
    )
    classified = classify_urls(pages, static_rules, learned_rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "learnt_rule"
    )


def repair_digests(turns: DataFrame, **options: object) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair, with a digest of the result."""
    repair = repair_conversations(turns, **options)
    digests = transcript_digests(repair.turns).toDF("digested", "sha256")
    joined = repair.report.join(digests, F.expr("conv_id <=> digested"), "left")
    return joined.selectExpr(
        *repair.report.columns, "nvl(sha256, sha2('', 256)) repaired_sha256"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run and digests of its runs and collapsed text."""
    longest_run_sql = "array_min(transform(runs, x -> struct(-x.length as shortness, x.start, x.period)))"
    run_lines_sql = r"transform(runs, x -> concat(concat_ws(',', x.start, x.length, x.period), '\n'))"
    return (
        find_periodic_runs(docs)
        .withColumn("longest", F.expr(longest_run_sql))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) as n_runs",
            "longest.start",
            "-longest.shortness as length",
            "longest.period",
            "-1000 * longest.shortness div longest.period as exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) as runs_sha256",
            "sha2(collapsed, 256) as collapsed_sha256",
        )
    )


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label a URL ``BLOCK`` if its host has a spam word or its document is toxic or low quality.

    The document id is the last number in the path. Other labeled pages get ``ALLOW``.
    """
    doc_id = F.regexp_extract(url_part("path"), r"(?<!\d)(\d++)\D*+\z", 1).try_cast(
        "long"
    )
    is_spam = F.arrays_overlap(
        url_tokens(), F.lit([f"host:{word}" for word in SPAM_WORDS])
    )
    urls = pages.select("url", doc_id.alias("doc_id"), is_spam.alias("spam"))
    verdict = F.when(F.expr("toxic = 1 or quality = 0"), BLOCK).when(
        F.expr("quality = 1"), ALLOW
    )
    labeled = (
        urls.where("not spam")
        .join(labels, "doc_id")
        .select("url", verdict.alias("verdict"))
    )
    return labeled.unionByName(
        urls.where("spam").select("url", F.lit(BLOCK).alias("verdict"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
    )
    return F.array_join(formatted, ",")
