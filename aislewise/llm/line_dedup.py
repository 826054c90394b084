"""Remove duplicate runs of lines across the corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window as a
fingerprint. A window is the shortest run that qualifies as a duplicate, so two copies of such a run
always select the same line. Only positions with a non-unique fingerprint become candidates.

Candidates are not self-joined, since a common footer would produce billions of pairs. Instead, each
is extended line by line in both directions and grouped by the extended run, keeping the first
occurrence. Longer duplicates form chains of these extensions, which are merged into a single span
to remove. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.frames import (
    ascii_lower,
    left_join_results,
    document_key,
    prepare_join_side,
    filter_by_keys,
    text_or_empty,
    split_words,
)
from aislewise.llm.lsh_forest import LSHForest
from aislewise.llm.spans import bind_once, total_span_length, merge_spans, remove_spans
from aislewise.storage.scratch import materialize

# Documents that would lose at least this fraction of their characters get a near-duplicate check.
_SUSPECT_REMOVAL_RATIO = 0.05


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 8,
    before_join: LSHForest | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first by ``doc_id`` and line number.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, so a repeated
    sentence is removed but a short phrase is not; ``min_lines=1`` removes every duplicate line.
    Lines are trimmed and compared by 64-bit hash. Blank lines are ignored when matching and are
    removed with any run that encloses them. The first occurrence of every line is always kept.

    Adds ``removed_runs`` (spans of original, zero-based line numbers) and ``n_removed_lines``.
    Null texts and texts without duplicates are unchanged; an exact duplicate becomes empty. Null
    ids sort last. Rows with the same id and text count as one document and get the same result.

    Line removal would reduce a near-duplicate to its edited lines, which downstream steps cannot
    distinguish from original text. If a similarity join follows, pass its settings as
    ``before_join``. A document that meets the similarity threshold against its main source is then
    left intact for the join to drop, or emptied if removals from that source would prevent the
    join from matching the two.
    """
    removals = find_repeated_runs(docs, min_lines, min_words)
    removals = (
        _resolve_near_duplicates(docs, removals, before_join)
        if before_join
        else removals.drop("source")
    )
    runs = F.col("removed_runs")
    return left_join_results(docs, removals, document_key(), sparse=True).withColumns(
        {
            "text": _text_without_removed_runs(),
            "removed_runs": F.coalesce(runs, F.array()),
            "n_removed_lines": F.coalesce(total_span_length(runs), F.lit(0)),
        }
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 8
) -> DataFrame:
    """Return each affected document's ``removed_runs`` and their most frequent ``source`` key."""
    winnowed = materialize(winnow(docs, min_lines, min_words))
    fingerprints = winnowed.select(F.explode("fingerprints.hash").alias("fingerprint"))
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matches = _with_context_lines(winnowed, min_lines - 1)
    matches = matches.join(
        prepare_join_side(duplicate_fingerprints), "fingerprint", "left_semi"
    )
    runs = materialize(_extend_matches(matches, min_lines, min_words))

    position = F.struct("doc", "variant", "start")
    earliest = runs.groupBy("run", "words").agg(
        F.min(position).alias("earliest"), F.max(position).alias("latest")
    )
    earliest = earliest.where("earliest < latest").drop("latest")
    duplicates = runs.join(prepare_join_side(earliest), ["run", "words"]).where(
        position > F.col("earliest")
    )
    source = F.mode(F.struct("earliest.doc", "earliest.variant"), True).alias("source")
    spans = duplicates.groupBy("doc", "variant").agg(
        F.expr("collect_set((start, end)) as all"), source
    )
    merged = merge_spans(F.col("all.start"), F.col("all.end"))
    return spans.select("doc", "variant", merged.alias("removed_runs"), "source")


def _text_without_removed_runs() -> Column:
    runs = F.col("removed_runs")
    cleaned = F.array_join(remove_spans(F.split("text", "\n"), runs), "\n")
    return F.when(runs.isNotNull(), cleaned).otherwise(F.col("text"))


def _resolve_near_duplicates(
    docs: DataFrame, removals: DataFrame, forest: LSHForest
) -> DataFrame:
    """Adjust ``removed_runs`` so a near-duplicate of its source loses all of its lines or none."""

    def shingles(column: str) -> Column:
        def hash_shingles(hashes: Column) -> Column:
            size = forest.shingle_words
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda start: F.xxhash64(F.slice(hashes, start, size))
            )

        words = split_words(ascii_lower(F.col(column)))
        return F.array_distinct(
            bind_once(F.transform(words, lambda x: F.xxhash64(x)), hash_shingles)
        )

    def is_near_duplicate(other_col: str) -> Column:
        overlap = F.size(F.array_intersect("own", other_col))
        total_size = F.size("own") + F.size(other_col)
        return overlap / (total_size - overlap) >= forest.threshold

    key_cols = ["doc", "variant"]
    removals = materialize(removals)
    texts = docs.select("doc_id", "text").withColumns(document_key())
    texts = left_join_results(
        texts, removals, {name: F.col(name) for name in key_cols}, sparse=True
    )
    is_candidate = bind_once(
        _text_without_removed_runs(),
        lambda cleaned: cleaned.rlike(r"\S")
        & (F.length(cleaned) <= (1 - _SUSPECT_REMOVAL_RATIO) * F.length("text")),
    )
    candidates = texts.where("source is not null").where(is_candidate)
    line_count = F.size(F.split("text", "\n")).alias("lines")
    partition_id = F.spark_partition_id().alias("part")
    candidates = candidates.select(
        *key_cols, "source", line_count, partition_id, shingles("text").alias("own")
    )
    candidates = materialize(candidates)

    sources = filter_by_keys(texts, candidates.select("source.*").distinct())
    sources = sources.withColumn("kept", _text_without_removed_runs()).select(
        F.struct(*key_cols).alias("source"),
        shingles("text").alias("was"),
        shingles("kept").alias("now"),
    )
    # The source of a common passage is a skewed join key, so replicate it per candidate partition.
    sources = materialize(sources).join(
        candidates.select("source", "part").distinct(), "source"
    )
    near_duplicates = candidates.join(sources.hint("merge"), ["source", "part"]).where(
        is_near_duplicate("was")
    )
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("lines").alias("end")))
    near_duplicates = near_duplicates.select(
        *key_cols,
        is_near_duplicate("now").alias("spared"),
        full_span.alias("everything"),
    )
    resolved = removals.join(materialize(near_duplicates), key_cols, "left").where(
        "spared is not true"
    )
    return resolved.select(
        *key_cols, F.coalesce("everything", "removed_runs").alias("removed_runs")
    )


def winnow(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each document's key, non-blank ``lines`` and winnowing ``fingerprints``."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(" \t\r"))).alias("hash"),
            F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        )

    def window_minimum(lines: Column, start: Column) -> Column:
        """Return the minimum hash and its index, or null if the document ends mid-window."""
        window = [F.get(lines, start + offset) for offset in range(min_lines)]
        candidates = [
            F.struct(line.hash.alias("hash"), (start + offset).alias("at"))
            for offset, line in enumerate(window)
        ]
        return F.coalesce(
            *[
                F.when(
                    _meets_min_length(window[:n], min_lines, min_words),
                    F.array_min(F.array(candidates[:n])),
                )
                for n in range(1, min_lines + 1)
            ]
        )

    def select_fingerprints(lines: Column) -> Column:
        minima = F.transform(lines, lambda _, start: window_minimum(lines, start))
        # Adjacent windows usually select the same line, so drop consecutive duplicates.
        fingerprints = bind_once(
            F.array_compact(minima),
            lambda values: F.filter(
                values, lambda x, i: ~x.at.eqNullSafe(F.get(values, i - 1).at)
            ),
        )
        return F.struct(lines.alias("lines"), fingerprints.alias("fingerprints"))

    lines = F.filter(
        F.transform(F.split(text_or_empty(), "\n"), build_line_struct),
        lambda x: x.words > 0,
    )
    key_cols = [value.alias(name) for name, value in document_key().items()]
    return docs.select(
        *key_cols, F.inline(F.array(bind_once(lines, select_fingerprints)))
    )


def _with_context_lines(winnowed: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint with ``radius`` lines on each side, null if out of bounds."""

    def add_context(fingerprint: Column) -> Column:
        context = [
            F.get("lines", fingerprint.at + offset)
            for offset in range(-radius, radius + 1)
        ]
        return F.struct(
            fingerprint.hash.alias("fingerprint"), F.array(context).alias("near")
        )

    return winnowed.select(
        "doc", "variant", F.inline(F.transform("fingerprints", add_context))
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return every qualifying run of up to ``min_lines`` lines that contains a fingerprint."""
    context = [F.col("near")[i] for i in range(2 * min_lines - 1)]
    extensions = []
    for lines_before in range(min_lines):
        for lines_after in range(min_lines - lines_before):
            run = context[min_lines - 1 - lines_before : min_lines + lines_after]
            extension = F.struct(
                F.xxhash64(*[line.hash for line in run]).alias("run"),
                reduce(add, [line.words for line in run]).alias("words"),
                run[0].number.alias("start"),
                (run[-1].number + 1).alias("end"),
            )
            extensions.append(
                F.when(_meets_min_length(run, min_lines, min_words), extension)
            )
    runs = matches.select("doc", "variant", F.inline(F.array(extensions)))
    return runs.where("words is not null")


def _meets_min_length(run: list[Column], min_lines: int, min_words: int) -> Column:
    """Return whether the run is long enough, or null if any of its lines is missing."""
    return reduce(add, [line.words for line in run]) >= (
        0 if len(run) >= min_lines else min_words
    )
