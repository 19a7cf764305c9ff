"""Chat formatting: link tool calls to their results, sort and validate them, and serialize to canonical JSON.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. With tool use, they also have ``tool_calls`` (see
:data:`TOOL_CALLS_SCHEMA`) and ``tool_call_id``, which identifies the call a result belongs to. Other columns are ignored.
Only Spark's built-in functions are used, and messages without calls or results bypass the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.llm.json_schema import (
    compute_schema_extent,
    parse_canonical_json,
    find_violations,
)
from casklake.operators.frames import evaluate_once, union_all_by_name
from casklake.operators.joins import join_lookup, join_null_safe
from casklake.operators.ranking import with_row_number
from casklake.sources.scratch import materialize, materialized, shuffle_files_freed

# ``arguments`` is a JSON string, and ``depends_on`` lists the ids of the calls whose results this call needs.
TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"


def format_conversations(
    messages_df: DataFrame, tools_df: DataFrame, messages_per_part: int = 1024
) -> DataFrame:
    """Aggregate the output of :func:`link_tool_calls` into one row per conversation, with ``json`` as ``{"messages":[...]}``.

    A conversation longer than ``messages_per_part`` is split, without truncation, into rows with a zero-based ``part``,
    and is never collected in a single task. The other columns are ``conv_id``, ``n_messages``, ``n_calls``, the sorted
    distinct ``problems``, and ``valid``, which is true when there are none.
    """
    linked_df = link_tool_calls(messages_df, tools_df)
    counts_df = messages_df.groupBy("conv_id").agg(F.count("*").alias("messages"))
    oversized_df = materialize(
        counts_df.filter(F.col("messages") > messages_per_part).select("conv_id")
    )
    parts_df = linked_df.withColumn("part", F.lit(0))
    if not oversized_df.isEmpty():
        split_df = _assign_parts(
            join_lookup(
                linked_df, oversized_df, ["conv_id"], "left_semi", nulls_match=True
            ),
            messages_per_part,
        )
        parts_df = join_lookup(
            parts_df, oversized_df, ["conv_id"], "left_anti", nulls_match=True
        ).unionByName(split_df)

    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "json", "problems"))
    ).alias("listed")
    aggregated_df = parts_df.groupBy("conv_id", "part").agg(
        sorted_messages, F.sum("n_calls").alias("n_calls")
    )
    problems = F.sort_array(F.array_distinct(F.flatten("listed.problems")))
    return aggregated_df.select(
        "conv_id",
        "part",
        F.size("listed").cast("long").alias("n_messages"),
        "n_calls",
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join("listed.json", ","), F.lit("]}")
        ).alias("json"),
    )


def link_tool_calls(messages_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Link tool calls to their results, then validate and serialize every message, including duplicates.

    Returns one row per message with ``conv_id``, ``position``, ``json``, ``n_calls`` and ``problems``.

    Sorting by ``position`` gives a topological order. Messages are ordered by turn, nulls last, with ties broken by a
    content hash. Calls within a message follow their dependencies, and results follow that message in call order,
    regardless of where they were logged. All rows with a null ``conv_id`` form one conversation. The JSON is compact,
    with sorted keys and no null fields. Arguments that are not valid JSON are serialized as a string.

    ``tools_df`` has a ``name`` and its ``parameters`` as a JSON Schema string. For duplicate names, the lexicographically
    smallest schema is used. Invalid messages are never dropped. Their errors are reported in ``problems`` as
    ``missing_role``, ``unknown_tool``, ``invalid_json``, ``keyword:path`` for each schema violation,
    ``repeated_call_id`` (results link to the first call), ``missing_result``, ``repeated_result``, ``orphan_result``
    (the result stays at its own turn), ``unmet_dependency`` (the dependency is unknown or in a later message) and
    ``dependency_cycle`` (affected calls come last, in their original order).
    """
    normalized_df = _normalize_messages(messages_df)
    has_calls = F.size("calls") > 0
    is_result = F.isnotnull("answers") | F.col("role").eqNullSafe("tool")
    sorted_calls_df = normalized_df.filter(has_calls).withColumn(
        "calls", evaluate_once(_sort_calls_topologically(F.col("calls")))
    )
    results_df = normalized_df.filter(is_result & ~has_calls)
    with (
        shuffle_files_freed(messages_df.sparkSession),
        materialized(sorted_calls_df) as call_messages_df,
        materialized(_build_call_index(call_messages_df, results_df)) as call_index_df,
    ):
        linked_df = materialize(
            union_all_by_name(
                [
                    _validate_call_messages(call_messages_df, call_index_df, tools_df),
                    _link_tool_results(results_df, call_index_df),
                ]
            )
        )
    return linked_df.unionByName(
        _serialize_messages(
            normalized_df.filter(~has_calls & ~is_result), F.col("sent"), F.lit(0)
        )
    )


def _assign_parts(linked_df: DataFrame, messages_per_part: int) -> DataFrame:
    """Assign each message a ``part``. The partition id breaks ties between duplicate messages to avoid skew."""
    with_partition_df = linked_df.withColumn("origin", F.spark_partition_id())
    numbered_df = with_row_number(
        with_partition_df, "number", ["position", "origin"], ["conv_id"]
    )
    part = F.floor((F.col("number") - 1) / messages_per_part).cast("int")
    return numbered_df.select(*linked_df.columns, part.alias("part"))


def _normalize_messages(messages_df: DataFrame) -> DataFrame:
    """Select and cast the supported columns, adding ``sent`` as the sort key within a conversation."""

    def get_optional_column(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages_df.columns else F.lit(None)).cast(
            data_type
        )

    calls = F.coalesce(
        F.array_compact(get_optional_column("tool_calls", TOOL_CALLS_SCHEMA)),
        F.array().cast(TOOL_CALLS_SCHEMA),
    )
    role = F.col("role").cast("string")
    text = F.col("text").cast("string")
    tool_call_id = get_optional_column("tool_call_id", "string").alias("answers")
    normalized_df = messages_df.select(
        "conv_id", "turn", role, text, calls.alias("calls"), tool_call_id
    )
    tiebreaker = F.xxhash64("role", "text", "calls", "answers")
    return normalized_df.withColumn(
        "sent",
        F.struct(F.isnull("turn").alias("last"), "turn", tiebreaker.alias("tie")),
    ).drop("turn")


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm. Each iteration appends the calls with no pending dependencies.

    Returns an array of (``call``, ``stuck``) structs, where ``stuck`` flags calls blocked by a dependency cycle.
    """

    def build_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return F.struct(
            sorted_calls.cast(TOOL_CALLS_SCHEMA).alias("placed"),
            pending_calls.cast(TOOL_CALLS_SCHEMA).alias("waiting"),
        )

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["waiting"]["id"]),
                F.lit(False),
            )

        ready_calls = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        return build_state(
            F.concat(state["placed"], ready_calls),
            F.filter(state["waiting"], is_blocked),
        )

    def flag_calls(call_array: Column, is_unresolved: bool) -> Column:
        return F.transform(
            call_array,
            lambda call: F.struct(
                call.alias("call"), F.lit(is_unresolved).alias("stuck")
            ),
        )

    def finalize(state: Column) -> Column:
        return F.concat(
            flag_calls(state["placed"], False), flag_calls(state["waiting"], True)
        )

    return F.aggregate(
        calls, build_state(F.array(), calls), append_ready_calls, finalize
    )


def _explode_calls(call_messages_df: DataFrame) -> DataFrame:
    """Return one row per call, with ``step`` as its one-based position in the message."""
    exploded_df = call_messages_df.select(
        "conv_id", "sent", F.posexplode("calls").alias("index", "each")
    )
    return exploded_df.select(
        "conv_id",
        "sent",
        (F.col("index") + 1).alias("step"),
        "each.stuck",
        "each.call.*",
    )


def _build_call_index(call_messages_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the ``first_call``, call count (``called``) and result count (``answered``) per conversation and call id."""
    calls_df = _explode_calls(call_messages_df).select(
        "conv_id", "id", F.struct("sent", "step", "name").alias("call")
    )
    references_df = union_all_by_name(
        [calls_df, results_df.select("conv_id", F.col("answers").alias("id"))]
    ).filter(F.isnotnull("id"))
    count_aggs = [
        F.count("call").alias("called"),
        F.count_if(F.isnull("call")).alias("answered"),
    ]
    return references_df.groupBy("conv_id", "id").agg(
        F.min("call").alias("first_call"), *count_aggs
    )


def _join_call_index(df: DataFrame, call_index_df: DataFrame) -> DataFrame:
    return join_null_safe(
        df, call_index_df.hint("shuffle_hash"), ["conv_id", "id"], "left"
    )


def _validate_call_messages(
    call_messages_df: DataFrame, call_index_df: DataFrame, tools_df: DataFrame
) -> DataFrame:
    errors_df = _find_call_errors(call_messages_df, tools_df).union(
        _find_link_errors(call_messages_df, call_index_df)
    )
    message_errors_df = errors_df.groupBy("conv_id", "sent").agg(
        F.collect_set("problem").alias("problems")
    )
    validated_df = join_null_safe(
        call_messages_df,
        message_errors_df.hint("shuffle_hash"),
        ["conv_id", "sent"],
        "left",
    )
    return _serialize_messages(
        validated_df,
        F.col("sent"),
        F.lit(0),
        calls=F.col("calls.call"),
        problems=F.col("problems"),
    )


def _find_call_errors(call_messages_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Return one row per error in an individual call. Arguments are not shuffled as long as the tools can be broadcast."""
    schemas_df = tools_df.groupBy("name").agg(
        parse_canonical_json(F.min("parameters")).alias("schema"),
        F.lit(True).alias("known"),
    )
    with_extent_df = schemas_df.withColumn(
        "extent", compute_schema_extent(F.col("schema"))
    )
    joined_df = join_lookup(
        _explode_calls(call_messages_df), with_extent_df, ["name"], "left"
    )
    calls_df = joined_df.withColumn(
        "arguments", evaluate_once(parse_canonical_json(F.col("arguments")))
    )
    call_errors = _build_error_array(
        unknown_tool=F.isnull("known"),
        invalid_json=F.isnull("arguments"),
        dependency_cycle=F.col("stuck"),
    )
    errors = F.concat(
        call_errors,
        find_violations(F.col("arguments"), F.col("schema"), F.col("extent")),
    )
    return calls_df.select("conv_id", "sent", F.explode(errors).alias("problem"))


def _find_link_errors(
    call_messages_df: DataFrame, call_index_df: DataFrame
) -> DataFrame:
    """Return one row per referential integrity error in a message's call ids or its dependencies on other messages."""
    call_ids = F.col("calls.call.id")
    is_own_call = F.col("is_own")
    external_ids = F.array_except(
        F.flatten(F.array_compact("calls.call.depends_on")), F.array_compact(call_ids)
    )
    references_df = union_all_by_name(
        call_messages_df.select(
            "conv_id", "sent", F.explode(ids).alias("id"), F.lit(is_own).alias("is_own")
        )
        for ids, is_own in ((call_ids, True), (external_ids, False))
    )
    errors = _build_error_array(
        repeated_call_id=is_own_call & (F.col("called") > 1),
        missing_result=is_own_call & (F.coalesce("answered", F.lit(0)) == 0),
        repeated_result=is_own_call & (F.col("answered") > 1),
        unmet_dependency=~is_own_call
        & F.coalesce(F.col("first_call.sent") > F.col("sent"), F.lit(True)),
    )
    return _join_call_index(references_df, call_index_df).select(
        "conv_id", "sent", F.explode(errors).alias("problem")
    )


def _link_tool_results(results_df: DataFrame, call_index_df: DataFrame) -> DataFrame:
    joined_df = _join_call_index(
        results_df.withColumn("id", F.col("answers")), call_index_df
    )
    sort_key = F.coalesce("first_call.sent", "sent")
    step = F.coalesce("first_call.step", F.lit(0))
    problems = _build_error_array(orphan_result=F.isnull("first_call"))
    return _serialize_messages(
        joined_df, sort_key, step, tool=F.col("first_call.name"), problems=problems
    )


def _build_error_array(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _serialize_messages(
    messages_df: DataFrame,
    sort_key: Column,
    step: Column,
    *,
    calls: Column | None = None,
    tool: Column | None = None,
    problems: Column | None = None,
) -> DataFrame:
    """Serialize messages to JSON and return them in the output schema of :func:`link_tool_calls`."""

    def build_sorted_struct(**fields: Column | None) -> Column:
        return F.struct(
            *(
                fields[name].alias(name)
                for name in sorted(fields)
                if fields[name] is not None
            )
        )

    def canonicalize_call(call: Column) -> Column:
        arguments = F.coalesce(
            parse_canonical_json(call["arguments"]), call["arguments"].cast("variant")
        )
        dependencies = F.when(
            F.size(call["depends_on"]) > 0,
            F.sort_array(F.array_distinct(call["depends_on"])),
        )
        return build_sorted_struct(
            id=call["id"],
            name=call["name"],
            arguments=arguments,
            depends_on=dependencies,
        )

    message = build_sorted_struct(
        role=F.col("role"),
        content=F.col("text"),
        name=tool,
        tool_call_id=F.col("answers"),
        tool_calls=None if calls is None else F.transform(calls, canonicalize_call),
    )
    role_errors = _build_error_array(missing_role=F.isnull("role"))
    return messages_df.select(
        "conv_id",
        F.struct(sort_key.alias("follows"), step.alias("step"), "sent").alias(
            "position"
        ),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        F.size("calls").alias("n_calls"),
        F.sort_array(
            role_errors
            if problems is None
            else F.concat(role_errors, F.coalesce(problems, F.array()))
        ).alias("problems"),
    )
