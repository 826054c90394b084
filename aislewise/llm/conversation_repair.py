"""Repair conversations to alternate between user and assistant using minimum-cost edits.

1. Project each row to its role, fault and digest, and sort these globally.
2. Split conversations into segments of bounded length, each encoded as a string of symbols.
3. Compress each task's segments into one grammar and evaluate one transfer matrix per rule,
   so a pattern shared by many conversations is solved once.
4. Multiply each conversation's segment matrices in order to select an edit script per segment.
5. Apply the edit scripts to the rows.

Full texts are not shuffled before the last step. The only data aggregated per conversation is one
matrix per segment and the audit string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.llm.frames import digest128, prepare_join_side, text_or_empty
from aislewise.llm.tasks import Batches, map_batches, with_computed_columns
from aislewise.llm.turn_edits import (
    AUDIT_LETTERS,
    SCRIPT_LETTERS,
    EditCosts,
    EditScriptSolver,
)
from aislewise.storage.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_TIE_CHARACTERS = 32
_BLOCK_SYMBOLS = 1 << 16
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``turns`` and a ``report`` with one row per conversation.

    ``turns`` has the input columns plus a zero-based ``position`` and an ``edit`` code (K, R or I).
    An inserted turn has a ``conv_id``, a role and empty text; its other input columns are null.

    ``report`` has ``conv_id``, the number of ``gaps`` in the turn numbers, a row count for each of
    the ``FAULTS``, the number of ``illegal`` role transitions, the repair ``cost``, and an
    ``audit`` string listing the edits in order: D (delete), I (insert), K (keep), R (change role).
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 4096
) -> RepairResult:
    """Repair ``(conv_id, turn, role, text)`` rows, breaking cost ties by the audit's ASCII order.

    Roles are identified by their first letter. Each row gets at most one fault, in priority order:
    *blank* (whitespace only), *duplicate* (same role and text earlier in the conversation), or
    *truncated* (does not end in one of ``.!?``). Blank and duplicate rows are always deleted.

    Rows are ordered by ``turn``, nulls first. Ties are broken by role, text prefix and digest, so
    a repeated row sorts next to its original as a duplicate. Null text counts as blank, a null role
    must be reassigned, and rows with a null ``conv_id`` form one conversation. Texts are read in
    full regardless of length. ``gaps`` is null if it overflows a long. Empty input returns empty
    results, and ``segment_rows`` does not affect the output.
    """
    solver = EditScriptSolver(costs)
    schema = "costs array<double>, ranks array<tinyint>, scripts array<string>"
    segments_df = _build_segments(_detect_faults(turns_df), segment_rows)
    solved_df = materialize(
        with_computed_columns(
            segments_df, F.col("symbols"), solver.solve_segments, schema, _BLOCK_SYMBOLS
        )
    )

    chain = F.sort_array(F.collect_list(F.struct("segment", "costs", "ranks"))).alias(
        "chain"
    )
    chains_df = solved_df.groupBy("conv_id").agg(chain)
    routes_df = chains_df.selectExpr(
        "chain.segment as segments",
        "flatten(chain.costs) costs",
        "flatten(chain.ranks) ranks",
    ).mapInArrow(
        lambda batches: map(solver.route, batches),
        "segment long, cell long, closing string",
    )
    scripts_df = solved_df.join(routes_df, "segment").selectExpr(
        "conv_id",
        "segment",
        "rows",
        "concat(scripts[int(cell)], closing) as script",
        f"bigint(costs[int(cell)]) + {int(costs.insert)}L * length(closing) as cost",
    )
    scripts_df = materialize(scripts_df)
    return RepairResult(
        _apply_edits(turns_df, _expand_edit_scripts(scripts_df)),
        _build_report(scripts_df),
    )


def transcript_digests(turns_df: DataFrame) -> DataFrame:
    """Return ``(conv_id, sha256)`` of repaired turns as ``role:text`` lines, no trailing newline.

    Hashing is sequential, so each conversation streams through a single task without buffering.
    """
    output_schema = turns_df.select("conv_id", F.lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(output_schema)

    def iter_digests(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
            digest = sha256()
            for _, line in conv_rows:
                digest.update(line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def iter_digest_batches(batches: Batches) -> Batches:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    line_expr = r"binary(concat(if(position = 0, '', '\n'), role, ':', text)) as line"
    sorted_df = turns_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return map_batches(
        sorted_df.selectExpr("conv_id", line_expr),
        iter_digest_batches,
        output_schema.simpleString(),
    )


def _content_digest() -> Column:
    role = F.coalesce("role", F.lit(""))
    return digest128(F.concat_ws(":", F.length(role), role, text_or_empty()))


def _detect_faults(turns_df: DataFrame) -> DataFrame:
    """Compute each row's global sort key (``place``), role ``initial`` and ``fault`` code."""
    text = text_or_empty()
    metadata_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, _TIE_CHARACTERS).alias("opening"),
        _content_digest().alias("content"),
        F.spark_partition_id().alias("salt"),
        (~text.rlike(r"\S")).alias("blank"),
        (~text.rlike(r"[.!?]\s*+\z")).alias("truncated"),
    )
    sort_keys = ["conv_id", "turn", "role", "opening", "content", "salt"]
    sorted_df = (
        metadata_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("opening", "salt")
    )
    indexed_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )

    first_occurrences_df = indexed_df.groupBy("conv_id", "content").agg(
        F.min("place").alias("place"), (F.count("*") > 1).alias("recurs")
    )
    flagged_df = indexed_df.join(
        first_occurrences_df.select("place", "recurs"), "place", "left"
    )
    return flagged_df.selectExpr(
        "*",
        "if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o') as initial",
        "case when blank then 'b' when recurs is null then 'd' when truncated then 't' end fault",
    )


def _build_segments(faults_df: DataFrame, segment_rows: int) -> DataFrame:
    row_struct = F.struct("place", "turn", "content", "recurs", "initial", "fault")
    grouped = faults_df.groupBy("conv_id", F.expr(f"place div {int(segment_rows)}"))
    symbol_expr = "case when x.fault is null then x.initial when x.fault = 't' then upper(x.initial) end"
    return grouped.agg(
        F.sort_array(F.collect_list(row_struct)).alias("rows")
    ).selectExpr(
        "conv_id",
        "rows[0].place as segment",
        "rows",
        f"array_join(transform(rows, x -> {symbol_expr}), '', '-') as symbols",
    )


def _build_report(scripts_df: DataFrame) -> DataFrame:
    segment_stats_df = scripts_df.selectExpr(
        "conv_id",
        "segment",
        f"translate(script, '{SCRIPT_LETTERS}', '{AUDIT_LETTERS}') as audit",
        "cost",
        "array_join(rows.initial, '') as initials",
        "bigint(array_min(rows.turn)) as low",
        "bigint(array_max(rows.turn)) as high",
        "size(array_distinct(array_compact(rows.turn))) as numbers",
        *(
            f"size(filter(rows.fault, x -> x = '{fault[0]}')) as {fault}"
            for fault in FAULTS
        ),
    )
    window_clause = "over (partition by conv_id order by segment)"
    boundary_adjusted_df = segment_stats_df.selectExpr(
        "*",
        f"concat(lag(right(initials, 1), 1, '') {window_clause}, initials) as neighbours",
        f"numbers - if(lag(high) {window_clause} = low, 1, 0) as new_numbers",
    )
    agg_exprs = [
        "if(min(low) is null, 0, try_subtract(max(high), min(low) + (sum(new_numbers) - 1))) gaps",
        *(f"sum({fault}) as {fault}" for fault in FAULTS),
        "sum(regexp_count(neighbours, '(?!su|ua|au).(?=.)')) as illegal",
        "sum(cost) as cost",
        "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') as audit",
    ]
    return boundary_adjusted_df.groupBy("conv_id").agg(*map(F.expr, agg_exprs))


def _expand_edit_scripts(scripts_df: DataFrame) -> DataFrame:
    """Return one row per output turn with its ``position``, edit ``letter`` and source row key."""
    lengths_df = scripts_df.selectExpr(
        "conv_id", "segment", "length(replace(script, 'D')) as length"
    )
    start = F.sum("length").over(
        Window.partitionBy("conv_id").orderBy("segment")
    ) - F.col("length")
    steps_df = scripts_df.join(
        lengths_df.select("segment", start.alias("start")), "segment"
    ).selectExpr(
        "conv_id", "segment", "start", "posexplode(split(script, '')) as (step, letter)"
    )
    window_clause = "over (partition by segment order by step)"
    numbered_df = steps_df.selectExpr(
        "conv_id",
        "letter",
        f"start + count_if(letter != 'D') {window_clause} - 1 as position",
        "segment",
        f"if(letter in ('U', 'A'), -1, count_if(letter not in ('U', 'A')) {window_clause} - 1) as number",
    )
    source_df = scripts_df.selectExpr("segment", "posexplode(rows) as (number, origin)")
    edits_df = numbered_df.where("letter != 'D'").join(
        source_df, ["segment", "number"], "left"
    )
    source_cols = ["origin.turn", "origin.content", "origin.recurs"]
    return edits_df.select("conv_id", "position", "letter", *source_cols)


def _apply_edits(turns_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    edits_df = materialize(edits_df)
    source_df = turns_df.select(
        F.struct("*").alias("row"), _content_digest().alias("digest")
    )
    join_condition = F.expr(
        "row.conv_id <=> conv_id and row.turn <=> turn and digest = content"
    )
    matched_df = source_df.join(
        prepare_join_side(edits_df.where("content is not null")), join_condition
    ).drop("digest")
    # Only repeated content can match multiple rows, so limit the deduplication shuffle to those.
    deduplicated_df = matched_df.where("recurs").dropDuplicates(["conv_id", "position"])
    result_df = matched_df.where("not recurs").unionByName(deduplicated_df)
    result_df = result_df.unionByName(
        edits_df.where("content is null"), allowMissingColumns=True
    )

    role_expr = "case upper(letter) when 'U' then 'user' when 'A' then 'assistant' else row.role end"
    repaired_cols = {
        "conv_id": F.col("conv_id"),
        "role": F.expr(role_expr),
        "text": F.coalesce("row.text", F.lit("")),
        "position": F.col("position"),
        "edit": F.translate("letter", SCRIPT_LETTERS, AUDIT_LETTERS),
    }
    output_cols = {
        name: F.col("row")[name]
        for name in turns_df.columns
        if name.lower() not in repaired_cols
    } | repaired_cols
    return result_df.select(*[expr.alias(name) for name, expr in output_cols.items()])
