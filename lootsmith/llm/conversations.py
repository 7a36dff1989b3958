"""Repair chat logs so that user and assistant turns alternate after an optional system prompt.

Each conversation is reduced to a signature of roles and faults, ``suffix_automaton`` finds the
minimum-cost edits for all signatures together, and the edits are applied to the rows. Until that
last step, each text is represented by a fingerprint.

Rows are range-partitioned, sorted and processed in bounded chunks (pieces), so a very long
conversation is spread over many tasks. Only its signature and audit string, each one byte per row,
are ever held by a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lootsmith.llm.columns import WHITESPACE, let, null_to_empty
from lootsmith.llm.suffix_automaton import MUST_DELETE, EditCosts, find_min_cost_repairs
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

PIECE_ROWS = 1_024
"""Maximum rows of one conversation collected into a piece. Affects the plan, never the result."""

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_FAULT_TYPES = ("blank", "duplicate", "truncated")
_PREFIX_CHARS = 16
_DIGESTS_PER_BATCH = 10_000
_MESSAGE_KEYS = ["thread", "fingerprint"]


class RepairResult(NamedTuple):
    """A ``report`` with one row per conversation, and the repaired conversations' ``turns``."""

    report: DataFrame
    turns: DataFrame


def _normalize_messages(
    rows: DataFrame, key: str, turn: str, role: str, text: str
) -> DataFrame:
    """Standardize the input columns and add conversation and message hashes as join keys."""
    selected = rows.select(
        F.col(key), F.col(turn).cast("long"), null_to_empty(role), null_to_empty(text)
    )
    return selected.toDF("conversation", "turn", "role", "text").selectExpr(
        "*",
        "xxhash64(conversation) AS thread",
        "xxhash64(conversation, role, text) AS fingerprint",
    )


def _detect_faults(messages: DataFrame) -> DataFrame:
    """Drop the text and add each row's sort position (``place``) and ``fault`` type."""
    trimmed = F.rtrim("text", F.lit(WHITESPACE))
    metadata = messages.withColumn("ending", F.right(trimmed, F.lit(1))).selectExpr(
        "conversation",
        "turn",
        "role",
        f"left(text, {_PREFIX_CHARS}) AS opening",
        "fingerprint",
        "spark_partition_id() AS origin",
        "ending",
    )
    ordered = (
        write_scratch(metadata).orderBy(metadata.columns[:-1]).drop("opening", "origin")
    )
    indexed = write_scratch(
        ordered.withColumn("place", F.monotonically_increasing_id())
    )
    dedup_keys = ["conversation", "fingerprint"]
    occurrences = indexed.groupBy(dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    joined = lookup_join(
        indexed, occurrences.where("times > 1"), dedup_keys, null_safe=True
    )
    return joined.withColumn("fault", fault)


def _pieces(faults: DataFrame) -> DataFrame:
    """Chunk each conversation into pieces of consecutive ``rows``, keyed by their first ``place``."""
    initial_expr = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    letter_expr = f"IF(fault IS NULL, initial, IF(fault = 'truncated', upper(initial), '{MUST_DELETE}'))"
    row_expr = f"struct(place, turn, fingerprint, initial, {letter_expr} AS letter)"
    return write_scratch(
        faults.withColumn("initial", F.expr(initial_expr))
        .groupBy("conversation", F.expr(f"place div {PIECE_ROWS} AS run"))
        .agg(
            F.min("place").alias("piece"),
            F.expr(f"sort_array(collect_list({row_expr})) AS rows"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in _FAULT_TYPES),
        )
    )


def _preceding_sum(value: Column) -> Column:
    """Sum ``value`` over the preceding pieces of the conversation."""
    return (
        F.sum(value).over(Window.partitionBy("conversation").orderBy("piece")) - value
    )


def _build_signatures(pieces: DataFrame) -> DataFrame:
    """Compute each conversation's ``signature``, counts and piece ``spans``."""
    piece_summaries = pieces.withColumns(
        {
            "start": _preceding_sum(F.size("rows")).cast("int"),
            "size": F.size("rows"),
            "letters": F.array_join("rows.letter", ""),
            "initials": F.array_join("rows.initial", ""),
            "turns": F.array_distinct(F.array_compact("rows.turn")),
        }
    ).withColumn(
        "ends", F.expr("filter(turns, (turn, at) -> at IN (0, size(turns) - 1))")
    )
    # Only a piece's first and last turn numbers can also appear in another piece.
    aggregated = piece_summaries.groupBy("conversation").agg(
        F.expr(
            "sort_array(collect_list(struct(piece, start, size, letters, initials))) AS parts"
        ),
        F.expr("array_distinct(flatten(collect_list(ends))) AS ends"),
        F.expr("sum(size(turns) - size(ends)) AS inner_turns"),
        F.sum("size").alias("n_rows"),
        *(F.sum(name).alias(name) for name in _FAULT_TYPES),
    )
    gaps_expr = "try_subtract(array_max(ends) - (inner_turns + size(ends) - 1), array_min(ends))"
    valid_transitions_expr = (
        "regexp_count(array_join(parts.initials, ''), '(?=su|ua|au)')"
    )
    return write_scratch(
        aggregated.selectExpr(
            "conversation",
            "n_rows",
            f"IF(size(ends) = 0, 0, {gaps_expr}) AS gaps",
            *_FAULT_TYPES,
            f"n_rows - 1 - {valid_transitions_expr} AS illegal",
            "array_join(parts.letters, '') AS signature",
            "transform(parts, part -> struct(part.piece, part.start, part.size)) AS spans",
        )
    )


def _edits(plans: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with its ``edit`` and source ``row``."""

    def count_turns(edits: Column | str) -> Column:
        return F.length(F.replace(edits, F.lit("D")))

    def split_by_piece(steps: Column) -> Column:
        def slice_steps(span: Column) -> Column:
            piece_steps = F.slice(steps, span["start"] + 1, span["size"])
            return F.struct(span["piece"].alias("piece"), piece_steps.alias("steps"))

        return F.transform("spans", slice_steps)

    # A step is a row's edit plus any preceding inserts. The last also includes trailing inserts.
    steps = F.split("audit", r"(?<=[DKR])(?!I*\z)")
    piece_plans = plans.select(
        count_turns("audit").alias("n_turns"), F.inline(let(steps, split_by_piece))
    )
    row_edits_expr = "transform(split(step, ''), edit -> struct(edit, IF(edit = 'I', NULL, row) AS row))"
    edits = F.expr(f"flatten(zip_with(steps, rows, (step, row) -> {row_edits_expr}))")
    return (
        pieces.join(piece_plans, "piece")
        .withColumn(
            "first_turn", _preceding_sum(count_turns(F.array_join("steps", "")))
        )
        .select(
            "*",
            F.posexplode(F.filter(edits, lambda x: x["edit"] != "D")).alias("at", "x"),
        )
        .selectExpr(
            "conversation", "first_turn + at AS turn", "n_turns", "x.edit", "x.row"
        )
    )


def _apply_edits(edits: DataFrame, messages: DataFrame) -> DataFrame:
    texts = messages.select(*_MESSAGE_KEYS, "role", "text").dropDuplicates(
        _MESSAGE_KEYS
    )
    keyed_edits = edits.selectExpr(
        "*", "xxhash64(conversation) AS thread", "row.fingerprint"
    )
    retained_turns = keyed_edits.where("edit != 'I'").join(texts, _MESSAGE_KEYS)
    # A repaired conversation ends with the assistant, so distance from the end determines the role.
    expected_role_expr = "IF((n_turns - turn) % 2 = 1, 'assistant', 'user')"
    return retained_turns.unionByName(
        keyed_edits.where("edit = 'I'"), allowMissingColumns=True
    ).selectExpr(
        "conversation",
        "turn",
        f"IF(edit = 'K', role, {expected_role_expr}) AS role",
        "coalesce(text, '') AS text",
        "edit",
        "row.turn AS source_turn",
    )


def repair_conversations(
    rows: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> RepairResult:
    """Detect each conversation's faults and apply the minimum-cost edits that fix its role order.

    A row gets the first fault that applies: ``blank`` if it contains only ASCII whitespace,
    ``duplicate`` if its role and text appeared earlier, or ``truncated`` if it does not end in
    ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted. Roles are identified by
    their first letter.

    The report contains ``key``, ``n_rows``, the ``gaps`` in turn numbers, the three fault counts,
    the number of ``illegal`` role transitions, and the ``cost`` and ``audit`` from
    ``find_min_cost_repairs``. The turns contain ``key``, ``turn`` (renumbered from 0), ``role``,
    ``text``, the ``edit`` that produced them and their ``source_turn``. A conversation whose rows
    are all deleted appears only in the report.

    Rows are ordered by turn, nulls first, with ties broken by role, text prefix and then hash. Null
    keys form one conversation. A null text is blank, a null role is not system, user or assistant,
    and a repeated row is a duplicate. Texts are never shortened. No other column is read or
    returned, and empty input produces empty output.
    """
    messages = _normalize_messages(rows, key, turn, role, text)
    pieces = _pieces(_detect_faults(messages))
    signatures = _build_signatures(pieces)
    repairs = write_scratch(find_min_cost_repairs(signatures, costs))
    plans = lookup_join(signatures, repairs, "signature", "inner")
    report = plans.select(
        F.col("conversation").alias(key), "n_rows", *COUNT_COLUMNS, "audit"
    )
    turns = _apply_edits(_edits(plans, pieces), messages)
    return RepairResult(
        report, turns.toDF(key, turn, role, text, "edit", "source_turn")
    )


def hash_conversations(
    turns: DataFrame,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, sha256)``, the hex digest of each conversation's ordered ``role:text`` lines.

    SHA-256 cannot be parallelized, so one task reads a whole conversation, streaming it from a sort
    that can spill to disk. Null roles and texts are treated as empty strings, and ties on turn are
    broken by line content.
    """
    line = F.concat(null_to_empty(role), F.lit(":"), null_to_empty(text)).cast("binary")
    lines = turns.select(F.col(key), F.col(turn), line).toDF(
        "conversation", "turn", "line"
    )
    schema = StructType().add(key, lines.schema[0].dataType).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(rows: Iterable[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, content) in enumerate(rows):
            hasher.update(b"\n" + content if i else content)
        return hasher.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        digests = (
            (conv_id, compute_digest(group))
            for conv_id, group in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*digest_batch))), schema=arrow_schema
            )

    sorted_lines = lines.repartition("conversation").sortWithinPartitions(lines.columns)
    return sorted_lines.drop("turn").mapInArrow(hash_partition, schema)
