"""Pipeline that converts raw documents into training-ready token ids.

Each stage consumes the previous stage's output. Results are written as Parquet to the cluster's
shared directory and read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, returns no rows for empty input, and passes other
columns through unchanged regardless of their names, unless its docstring lists them as outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.jaccard_join import drop_near_duplicates
from aislewise.llm.line_dedup import remove_repeated_lines
from aislewise.llm.lsh_forest import LSHForest
from aislewise.llm.quality import drop_low_quality, train_quality_model
from aislewise.llm.tables import read_quality_training_labels, read_table
from aislewise.llm.tokenization import encode_documents, load_codec
from aislewise.storage.scratch import new_folder, scratch_scope

NEAR_DEDUP_FOREST = LSHForest()


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Nothing is dropped if there are no labels. Null text is scored as empty text. Rows with a null
    id are scored but excluded from training. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_quality_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, update ``n_chars``, and drop documents that become blank.

    Near-duplicates are deferred to the next stage or dropped rather than reduced to fragments.
    Null or blank input texts are kept. Null ids sort last, and duplicate rows get the same result.
    """
    texts_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    cleaned_df = remove_repeated_lines(texts_df, before_join=NEAR_DEDUP_FOREST)
    is_modified = F.col("n_removed_lines") > 0
    row_struct = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row_struct = row_struct.withField("n_chars", n_chars)
    filtered_df = cleaned_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(row_struct.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near-duplicates.

    Null and empty texts form one group, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, NEAR_DEDUP_FOREST)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Ids are ignored, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the tokens decode to the original text. Null or empty text produces
    no tokens. Ids are ignored, and every duplicate row is encoded.
    """
    texts_df = docs.select(F.struct("*").alias("row"), "text")
    encoded_df = encode_documents(texts_df, load_codec(), round_trip=True)
    row_struct = F.col("row")
    for col_name in ("token_ids", "n_tokens"):
        row_struct = row_struct.withField(col_name, F.col(col_name))
    row_struct = row_struct.withField(
        "round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))
    )
    return encoded_df.select(row_struct.alias("row")).select("row.*").drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = new_folder(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(output_dir, mode="append")
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
    return docs
