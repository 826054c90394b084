"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import sys
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislewise.errors import DataError
from aislewise.jobs import files
from aislewise.jobs.catalog import (
    TaxonomyStore,
    load_taxonomy,
    publish_category_suggestions,
    publish_name_matches,
)
from aislewise.jobs.collaborative import refresh_lists, train_and_publish
from aislewise.jobs.itemsets import publish_itemsets
from aislewise.jobs.profiles import MonthlySpending, ProfileStore
from aislewise.jobs.recommendations import publish_recommendations, publish_vectors
from aislewise.jobs.records import CustomerRecords
from aislewise.jobs.segments import assign_new_customers, publish_segments
from aislewise.jobs.tuning import tune_and_publish
from aislewise.operators.children import child_pages
from aislewise.operators.contrasts import backtest_rules
from aislewise.operators.itemset_tree import BasketSets
from aislewise.operators.profiles import active_customers
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.sales import Sales
from aislewise.queries.index import all_queries
from aislewise.scaling.sized import local_frame
from aislewise.session import get_session
from aislewise.settings import (
    CATEGORY_LEVELS,
    PRODUCT,
    Assignment,
    Caps,
    Clustering,
    Mining,
    Thresholds,
)
from aislewise.sources.streams import TEXT_SCHEMA, read_landing
from aislewise.sources.tables import SCHEMAS, as_baskets, as_lines, read_input
from aislewise.sources.text import read_lines
from aislewise.storage.tables import Table, publish
from aislewise.streaming import ingest, receipts, segments, serving
from aislewise.streaming.itemsets import ItemsetStream
from aislewise.streaming.job import StreamJob

_MAX_DISPLAY_ROWS = 100
_RECEIPT_STREAMS = {
    "profiles": receipts.ProfileStream,
    "history": receipts.HistoryStream,
    "demand": receipts.DemandStream,
    "rules": receipts.RuleStream,
    "recommendations": receipts.RecommendationStream,
    "segments": segments.SegmentStream,
}


def fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is less than 1")
    return int(text)


def _path(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _option_spec(arg_type: Callable, default: object, help_text: str) -> dict:
    return {"type": arg_type, "default": default, "help": help_text}


OPTIONS = {
    "transactions": _option_spec(
        str, files.FileOptions.transactions, "text file of baskets"
    ),
    "products": _option_spec(
        str, files.FileOptions.products, "text file of categorized products"
    ),
    "output": _option_spec(
        str, files.FileOptions.output, "folder for the job's tables"
    ),
    "strict": {"action": "store_true", "help": "stop at a malformed catalog line"},
    "receipts": _path("Parquet receipts"),
    "catalog": _path("the catalog"),
    "catalog-format": {
        "choices": ["parquet", "text", "store"],
        "default": "parquet",
        "help": "a table of lines, a text file, or the output folder of build-taxonomy",
    },
    "edits": _path("Parquet catalog edits"),
    "data": _path("folder of input tables"),
    "landing": _path("folder in which new files arrive"),
    "published": _path("output folder of the batch job to answer from"),
    "target": _option_spec(int, files.FileOptions.target, "customer to serve"),
    "targets": {
        "type": int,
        "nargs": "+",
        "help": "customers to serve, rather than everyone",
    },
    "seed": _option_spec(int, Assignment.seed, "seed of all random choices"),
    "customers": _option_spec(
        positive, Assignment.customers, "customers to deal the baskets out to"
    ),
    "support": _option_spec(fraction, Thresholds.support, "least support of a rule"),
    "confidence": _option_spec(
        fraction, Thresholds.confidence, "least confidence of a rule"
    ),
    "class-support": _option_spec(fraction, Thresholds.support, "for class rules"),
    "class-confidence": _option_spec(
        fraction, Thresholds.confidence, "for class rules"
    ),
    "subclass-support": _option_spec(
        fraction, Thresholds.support, "for subclass rules"
    ),
    "subclass-confidence": _option_spec(
        fraction, Thresholds.confidence, "for subclass rules"
    ),
    "per-subclass": _option_spec(
        positive, Caps.per_subclass, "most products of one subclass in a list"
    ),
    "per-class": _option_spec(
        positive, Caps.per_class, "most products of one class in a list"
    ),
    "supports": {
        **_option_spec(fraction, [0.01, 0.04, 0.08], "supports to try"),
        "nargs": "+",
    },
    "confidences": {
        **_option_spec(fraction, [0.2, 0.3, 0.6], "confidences to try"),
        "nargs": "+",
    },
    "split-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day to test on",
    },
    "k": _option_spec(positive, 5, "how many of each customer's recommendations count"),
    "levels": {
        **_option_spec(str, CATEGORY_LEVELS, "what the sets consist of"),
        "choices": [*CATEGORY_LEVELS, PRODUCT],
        "nargs": "+",
    },
    "max-size": _option_spec(
        positive, None, "most members of a set, if not all sets are wanted"
    ),
    "max-distance": {
        **_option_spec(int, 2, "most edits from a name to a product"),
        "choices": range(4),
    },
    "page-size": _option_spec(positive, 10_000, "most ids in one row"),
    "list-length": _option_spec(positive, 5, "products for each customer"),
    "cards": _path("Parquet table with the customer_id values to erase"),
    "refresh-every": _option_spec(
        positive, 1, "batches from one refresh of recommendations to the next"
    ),
    "table": _path("a table that a job has written"),
    "clusters": _option_spec(positive, Clustering.clusters, "number of segments"),
    "iterations": _option_spec(
        positive, Clustering.iterations, "most k-means iterations"
    ),
    "fixed-start": {"action": "store_true", "help": "start from the first customers"},
    "keep": {
        "required": True,
        "choices": list(_RECEIPT_STREAMS),
        "help": "what to keep current",
    },
    "files-per-batch": _option_spec(positive, 1000, "most files in one batch"),
    "every": {
        "help": "keep running at this interval, such as '5 minutes', rather than catch up"
    },
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
}


def _build_file_options(args: Namespace) -> files.FileOptions:
    return files.FileOptions(
        transactions=args.transactions,
        products=args.products,
        output=args.output,
        target=args.target,
        assignment=Assignment(args.customers, args.seed),
        thresholds=Thresholds(args.support, args.confidence),
        strict=args.strict,
    )


def _read_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.catalog_format == "store":
        raise DataError("a taxonomy can only be built from catalog lines")
    if args.catalog_format == "text":
        return read_lines(spark, args.catalog)
    return as_lines(read_input(spark, "catalog_lines", args.catalog))


def _taxonomy(spark: SparkSession, args: Namespace) -> Taxonomy:
    if args.catalog_format == "store":
        return TaxonomyStore(spark, args.catalog).load()
    return load_taxonomy(_read_catalog(spark, args), args.output, args.strict)


def _read_receipts(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, "receipts", args.receipts)


def _read_sales(spark: SparkSession, args: Namespace) -> Sales:
    return Sales.from_receipts(_read_receipts(spark, args), _taxonomy(spark, args))


def _build_mining_config(args: Namespace) -> Mining:
    return Mining(
        classes=Thresholds(args.class_support, args.class_confidence),
        subclasses=Thresholds(args.subclass_support, args.subclass_confidence),
    )


def _show_listing(
    listing: files.Listing, table_name: str, summarize: bool = True
) -> None:
    published_df = publish(listing.rows, f"{listing.options.output}/{table_name}")
    if summarize:
        print(listing.summary())
    published_df.orderBy("rank", "product_id").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_stream(
    job: StreamJob, args: Namespace, schema: str, file_format: str = "parquet"
) -> None:
    stream = read_landing(
        job.spark, args.landing, schema, args.files_per_batch, file_format
    )
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream)


def recommend_files(spark: SparkSession, args: Namespace) -> None:
    """Recommend products to one customer from transaction and product text files."""
    _show_listing(
        files.recommend_for_target(spark, _build_file_options(args)),
        "target_recommendations",
    )


def report_files(spark: SparkSession, args: Namespace) -> None:
    """Report unpurchased products in one customer's top subclasses from two text files."""
    _show_listing(
        files.report_for_target(spark, _build_file_options(args)), "target_report"
    )


def run_files(spark: SparkSession, args: Namespace) -> None:
    """Generate one customer's recommendations and report, reading the two text files once."""
    report, recommendations = files.report_and_recommend(
        spark, _build_file_options(args)
    )
    _show_listing(recommendations, "target_recommendations")
    _show_listing(report, "target_report", summarize=False)


def rules_files(spark: SparkSession, args: Namespace) -> None:
    """Mine and publish class and subclass association rules from two text files."""
    files.publish_rules(spark, _build_file_options(args))


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Publish every customer's recommendations."""
    targets = args.targets and local_frame(
        spark, list(zip(args.targets)), "customer_id long"
    )
    caps = Caps(args.per_subclass, args.per_class)
    taxonomy = _taxonomy(spark, args)
    publish_recommendations(
        _read_receipts(spark, args),
        taxonomy,
        args.output,
        _build_mining_config(args),
        caps,
        targets=targets,
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Backtest a grid of support and confidence, and publish recommendations with the best pair."""
    grid = [Thresholds(s, c) for s in args.supports for c in args.confidences]
    trials_df = tune_and_publish(
        _read_receipts(spark, args),
        _taxonomy(spark, args),
        args.output,
        grid,
        args.split_day,
        args.k,
    )
    publish(trials_df, f"{args.output}/tuning").orderBy("support", "confidence").show(
        len(grid)
    )


def train_collaborative(spark: SparkSession, args: Namespace) -> None:
    """Train a collaborative filtering model, publish recommendations, and compare to best sellers."""
    sources = _read_receipts(spark, args), _taxonomy(spark, args)
    settings = args.split_day, args.list_length, args.seed
    _, report_df = train_and_publish(*sources, args.output, *settings)
    report_df.show()


def score_collaborative(spark: SparkSession, args: Namespace) -> None:
    """Refresh all recommendations using the saved collaborative filtering model."""
    refresh_lists(
        _read_receipts(spark, args),
        _taxonomy(spark, args),
        args.output,
        args.list_length,
    )


def itemsets(spark: SparkSession, args: Namespace) -> None:
    """Publish frequent itemsets of any size and their association rules."""
    thresholds = Thresholds(args.support, args.confidence)
    levels = list(dict.fromkeys(args.levels))
    publish_itemsets(
        _read_sales(spark, args), args.output, thresholds, levels, args.max_size
    )


def retest(spark: SparkSession, args: Namespace) -> None:
    """Mine rules from receipts before the split day, and publish a backtest on the rest."""
    periods = Sales.around(
        _read_receipts(spark, args), _taxonomy(spark, args), args.split_day
    )
    levels = list(dict.fromkeys(args.levels))
    train_baskets, test_baskets = (
        BasketSets.of(sales.baskets, levels) for sales in periods
    )
    rules_df = backtest_rules(
        train_baskets, test_baskets, Thresholds(args.support, args.confidence)
    )
    publish(rules_df, f"{args.output}/retested_rules").groupBy(
        "level", "verdict"
    ).count().show()


def store_records(spark: SparkSession, args: Namespace) -> None:
    """Publish profiles, purchase history and recommendations in a form that allows erasure."""
    caps = Caps(args.per_subclass, args.per_class)
    taxonomy = _taxonomy(spark, args)
    CustomerRecords(spark, args.output).build(
        _read_receipts(spark, args), taxonomy, _build_mining_config(args), caps
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase customers from the store-records output, and list stale files that need deleting."""
    CustomerRecords(spark, args.output).erase(
        read_input(spark, "target_customers", args.cards)
    )


def vectors(spark: SparkSession, args: Namespace) -> None:
    """Publish the subclass vectors."""
    publish_vectors(_read_sales(spark, args), args.output, _build_mining_config(args))


def profiles(spark: SparkSession, args: Namespace) -> None:
    """Validate and publish every customer's profile."""
    ProfileStore(spark, args.output).build(
        _read_receipts(spark, args), _taxonomy(spark, args)
    )


def restate_profiles(spark: SparkSession, args: Namespace) -> None:
    """Reclassify the purchases in published profiles using an updated catalog."""
    ProfileStore(spark, args.output).restate(
        _read_receipts(spark, args), _taxonomy(spark, args)
    )


def merge_spending(spark: SparkSession, args: Namespace) -> None:
    """Merge receipts for months not yet loaded into the stored spending."""
    spending = MonthlySpending(spark, args.output)
    print(
        "merged:", *spending.merge(_read_receipts(spark, args), _taxonomy(spark, args))
    )


def build_taxonomy(spark: SparkSession, args: Namespace) -> None:
    """Build and store a taxonomy from a catalog."""
    TaxonomyStore(spark, args.output).build(_read_catalog(spark, args), args.strict)


def merge_taxonomy(spark: SparkSession, args: Namespace) -> None:
    """Merge catalog edits into a stored taxonomy."""
    store = TaxonomyStore(spark, args.output)
    edits_df = read_input(spark, "catalog_updates", args.edits)
    store.merge(as_lines(edits_df, order="update_id"), args.strict)
    store.publish()


def categorize(spark: SparkSession, args: Namespace) -> None:
    """Suggest a subclass for every uncategorized product."""
    publish_category_suggestions(_taxonomy(spark, args), args.output)


def match_names(spark: SparkSession, args: Namespace) -> None:
    """Fuzzy-match unknown item names to catalog products."""
    taxonomy = _taxonomy(spark, args)
    publish_name_matches(
        _read_receipts(spark, args), taxonomy, args.output, args.max_distance
    )


def list_children(spark: SparkSession, args: Namespace) -> None:
    """Publish paginated lists of products per subclass and subclasses per class."""
    publish(
        child_pages(_taxonomy(spark, args), args.page_size),
        f"{args.output}/child_pages",
    )


def segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers, and store the segments and their centroids."""
    clustering = Clustering(args.clusters, args.iterations, args.seed)
    publish_segments(
        _read_sales(spark, args), args.output, clustering, args.fixed_start
    )


def place(spark: SparkSession, args: Namespace) -> None:
    """Assign new customers to the stored segments."""
    publish(
        assign_new_customers(_read_sales(spark, args), args.output),
        f"{args.output}/newcomers",
    )


def stream_receipts(spark: SparkSession, args: Namespace) -> None:
    """Update tables incrementally from a stream of receipts."""
    caps = Caps(args.per_subclass, args.per_class)
    settings = {
        "rules": [_build_mining_config(args)],
        "recommendations": [_build_mining_config(args), caps, args.refresh_every],
        "segments": [Clustering(args.clusters, args.iterations, args.seed)],
    }.get(args.keep, [])
    job = _RECEIPT_STREAMS[args.keep](
        spark, args.output, _taxonomy(spark, args), *settings
    )
    _run_stream(job, args, SCHEMAS["receipts"])


def stream_itemsets(spark: SparkSession, args: Namespace) -> None:
    """Update frequent itemsets of any size and their rules from a stream of receipts."""
    thresholds = Thresholds(args.support, args.confidence)
    job = ItemsetStream(spark, args.output, _taxonomy(spark, args), thresholds)
    _run_stream(job, args, SCHEMAS["receipts"])


def stream_baskets(spark: SparkSession, args: Namespace) -> None:
    """Encode and append incoming transaction files."""
    job = ingest.BasketIngest(spark, args.output, _taxonomy(spark, args))
    _run_stream(job, args, TEXT_SCHEMA, "text")


def stream_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming catalog edits into a stored taxonomy."""
    _run_stream(
        ingest.CatalogStream(spark, args.output), args, SCHEMAS["catalog_updates"]
    )


def stream_checkout(spark: SparkSession, args: Namespace) -> None:
    """Suggest a coupon for each incoming receipt using published vectors."""
    vectors_df = Table(spark, f"{args.published}/vectors").read()
    job = serving.CheckoutStream(spark, args.output, _taxonomy(spark, args), vectors_df)
    _run_stream(job, args, SCHEMAS["receipts"])


def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Serve incoming requests from published recommendations."""
    recommendations_df = Table(spark, f"{args.published}/recommendations").read()
    active_df = active_customers(
        as_baskets(_read_receipts(spark, args), drop_repeats=False)
    )
    job = serving.RequestStream(spark, args.output, recommendations_df, active_df)
    _run_stream(job, args, SCHEMAS["rec_requests"])


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder and store its result."""
    publish(
        all_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
    ).show()


def describe(spark: SparkSession, args: Namespace) -> None:
    """List a table's metadata and its current and unused Parquet folders."""
    table = Table(spark, args.table)
    lines = [f"note {name}: {value}" for name, value in table.notes().items()]
    lines += [f"current {folder}" for folder in table.folders()]
    print(*lines, *(f"unused {folder}" for folder in table.unused_folders()), sep="\n")


_FILE_OPTIONS = "transactions products strict"
_CATALOG_OPTIONS = "catalog catalog-format strict"
_LANDING_OPTIONS = "landing files-per-batch every"
_THRESHOLD_OPTIONS = (
    "class-support class-confidence subclass-support subclass-confidence"
)
_STREAM_OPTIONS = "per-subclass per-class refresh-every clusters iterations seed"

COMMANDS = {
    recommend_files: f"{_FILE_OPTIONS} target seed customers support confidence",
    report_files: f"{_FILE_OPTIONS} target seed customers",
    run_files: f"{_FILE_OPTIONS} target seed customers support confidence",
    rules_files: f"{_FILE_OPTIONS} support confidence",
    recommend: f"receipts {_CATALOG_OPTIONS} {_THRESHOLD_OPTIONS} per-subclass per-class targets",
    tune: f"receipts {_CATALOG_OPTIONS} supports confidences split-day k",
    train_collaborative: f"receipts {_CATALOG_OPTIONS} split-day list-length seed",
    score_collaborative: f"receipts {_CATALOG_OPTIONS} list-length",
    itemsets: f"receipts {_CATALOG_OPTIONS} support confidence levels max-size",
    retest: f"receipts {_CATALOG_OPTIONS} support confidence levels split-day",
    store_records: f"receipts {_CATALOG_OPTIONS} {_THRESHOLD_OPTIONS} per-subclass per-class",
    erase: "cards",
    vectors: f"receipts {_CATALOG_OPTIONS} {_THRESHOLD_OPTIONS}",
    profiles: f"receipts {_CATALOG_OPTIONS}",
    restate_profiles: f"receipts {_CATALOG_OPTIONS}",
    merge_spending: f"receipts {_CATALOG_OPTIONS}",
    build_taxonomy: _CATALOG_OPTIONS,
    merge_taxonomy: "edits strict",
    categorize: _CATALOG_OPTIONS,
    match_names: f"receipts {_CATALOG_OPTIONS} max-distance",
    list_children: f"{_CATALOG_OPTIONS} page-size",
    segment: f"receipts {_CATALOG_OPTIONS} clusters iterations seed fixed-start",
    place: f"receipts {_CATALOG_OPTIONS}",
    stream_receipts: f"keep {_LANDING_OPTIONS} {_CATALOG_OPTIONS} {_THRESHOLD_OPTIONS} {_STREAM_OPTIONS}",
    stream_itemsets: f"{_LANDING_OPTIONS} {_CATALOG_OPTIONS} support confidence",
    stream_baskets: f"{_LANDING_OPTIONS} {_CATALOG_OPTIONS}",
    stream_catalog: _LANDING_OPTIONS,
    stream_checkout: f"published {_LANDING_OPTIONS} {_CATALOG_OPTIONS}",
    stream_requests: f"published receipts {_LANDING_OPTIONS}",
    query: "name data",
    describe: "table",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="aislewise", allow_abbrev=False)
    parser.set_defaults(
        **{
            name.replace("-", "_"): spec.get("default")
            for name, spec in OPTIONS.items()
        }
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            allow_abbrev=False,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for name in [*options.split(), "output"]:
            subparser.add_argument(f"--{name}", **OPTIONS[name])
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 for invalid options and 1 for data errors."""
    args = build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or get_session(), args)
    except DataError as error:
        print(f"aislewise: {error}", file=sys.stderr)
        return 1
    return 0
