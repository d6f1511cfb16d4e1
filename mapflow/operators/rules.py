"""Apply a mapping's rules in one pass over the source, using projections and one join per lookup.

Failures are recorded as column values rather than raised, so one pass finds every invalid cell in every row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    get,
    lit,
    map_from_arrays,
    max_by,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StringType

from mapflow.frames import create_local_df, get_string_columns
from mapflow.functions import casts
from mapflow.functions.columns import (
    col,
    cols,
    isolate_codegen,
    case_when,
    alias_columns,
    null,
    text_array,
    text_literal,
)
from mapflow.functions.text import coded, folded, trim_setting, trimmed
from mapflow.functions.types import TypeKind, SqlType
from mapflow.operators.partitioning import (
    estimated_bytes,
    coalesce_if_small,
    join_hot_keys_first,
    join_lookup,
    prune_lookup,
)
from mapflow.plans.mapping import ROW_NO, TEMPLATE_TOKEN, Mapping, Rule, RuleType

FAILURE_COLUMNS = ("error_column", "error_kind", "error_value", "error_reason")

# Value maps with more codes are joined like lookup tables instead of being inlined as map literals.
MAX_INLINE_CODES = 64
# Cache size for compiled mappings, since a stream reapplies its mapping to every micro-batch.
COMPILED_MAPPINGS = 64
# A partial broadcast doubles the scans of the source, so it is used only for a mapping's largest tables.
MAX_SPLIT_TABLES = 2

Lookups = dict[str, DataFrame | None]
# Rules that share one join. The first rule's normalized text is the join key.
_Join = tuple[Rule, ...]
# Successive projections. Each adds columns that the next may reference.
_Steps = list[list[Column]]


class _CompiledMapping(NamedTuple):
    """A mapping compiled to projections. Each join has a key expression and steps that evaluate its rules."""

    before_joins: list[Column]
    per_join: list[tuple[Column, _Steps]]
    after_joins: _Steps
    outputs: list[Column]


class _RuleMatch(NamedTuple):
    """A rule's resolved value for a row, before casting. Only value maps and lookups can be ``unmatched``."""

    value: Column
    unmatched: Column | None = None
    data_type: DataType = StringType()


def is_valid() -> Column:
    return col("error_kind").isNull()


def is_failed() -> Column:
    return col("error_kind").isNotNull()


def is_rule_failure() -> Column:
    """Return whether a row failed a rule, as opposed to a target constraint."""
    return is_failed() & col("error_kind").isin("cast", "unmapped", "lookup")


def raw_column(rule: Rule) -> Column:
    """Return the :func:`apply_rules` column that holds the rule's untrimmed input text."""
    return col(_name("raw", rule))


def is_unmatched(rule: Rule) -> Column:
    """Return whether a non-blank cell had no match, regardless of any fallback."""
    return col(_name("unmatched", rule)) if rule.matches_cells else lit(False)


def fault_of(rule: Rule) -> Column:
    """Return the column that holds the rule's error kind: ``cast``, ``unmapped``, ``lookup`` or null."""
    return col(_name("fault", rule))


def failure_reason(rule: Rule, mapping: Mapping) -> Column:
    """Build a rule's error message for the data provider, stating the invalid value and what was expected."""
    return _format_reason(
        fault_of(rule),
        raw_column(rule),
        lit(_type_name(rule, mapping)),
        lit(_lookup_source_name(rule)),
    )


def apply_rules(
    source: DataFrame, mapping: Mapping, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the rule results and first failure for each source row. No rows are added or dropped.

    The result has ``row_no`` and the ``keep`` columns; one column per rule, named after its target,
    cast but not yet rounded, and null where that rule fails; the columns of :func:`raw_column`,
    :func:`is_unmatched` and :func:`fault_of`; and ``FAILURE_COLUMNS`` for the first failing rule.
    A lookup table that is missing or ``None`` is treated as empty.
    """
    joins = _group_by_join(mapping, lookups)
    lookup_dfs = [_entries(source.sparkSession, rules, lookups) for rules in joins]
    found_types = tuple(
        tuple(field.dataType for field in lookup_df.schema[2:])
        for lookup_df in lookup_dfs
    )
    before_joins, per_join, after_joins, outputs = _compile(mapping, joins, found_types)

    passthrough_columns = cols([ROW_NO, *keep])
    df = raw_df = source.select(*passthrough_columns, *before_joins)
    largest_lookups = sorted(lookup_dfs, key=estimated_bytes)[-MAX_SPLIT_TABLES:]
    for lookup_df, (key_expr, steps) in zip(lookup_dfs, per_join):
        join_key = lookup_df.columns[0]
        df = df.withColumn(join_key, key_expr)
        key_rows = raw_df.withColumn(join_key, key_expr)
        pruned_lookup = prune_lookup(lookup_df, key_rows, [join_key])
        if lookup_df in largest_lookups:
            df = join_hot_keys_first(
                df, pruned_lookup, {join_key: key_expr}, ROW_NO, key_rows
            )
        else:
            df = join_lookup(
                df,
                pruned_lookup,
                [join_key],
                ROW_NO,
                key_rows=key_rows,
                formulas={join_key: key_expr},
            )
        df = _apply_projections(df, steps)
    return _apply_projections(df, after_joins).select(*passthrough_columns, *outputs)


def _apply_projections(df: DataFrame, steps: _Steps) -> DataFrame:
    for step in steps:
        df = df.select("*", *step)
    return df


@lru_cache(COMPILED_MAPPINGS)
def _compile(
    mapping: Mapping,
    joins: tuple[_Join, ...],
    found_types: tuple[tuple[DataType, ...], ...],
) -> _CompiledMapping:
    """Compile the mapping to projections. ``found_types`` holds each rule's lookup result type, per join."""
    raw_inputs = {_name("raw", rule): _raw_text(rule) for rule in mapping.rules}

    # Evaluate rules right after their join, so later shuffles carry their raw text only for failed rows.
    per_join, join_matches = [], {}
    for rules, types in zip(joins, found_types):
        key_rule = rules[0]
        matches = {
            rule: _resolve_from_join(rule, key_rule, data_type)
            for rule, data_type in zip(rules, types)
        }
        error_values = {
            _name("refused", rule): when(fault_of(rule).isNotNull(), raw_column(rule))
            for rule in rules
        }
        steps = [*_build_result_steps(mapping, matches), error_values]
        per_join.append(
            (
                _prepare_text(key_rule, raw_column(key_rule)),
                [alias_columns(step) for step in steps],
            )
        )
        join_matches |= matches

    inline_matches = {
        rule: _resolve_inline(rule)
        for rule in mapping.rules
        if rule not in join_matches
    }
    normalized_inputs = {
        _name("text", rule): _prepare_text(rule, raw_column(rule))
        for rule in inline_matches
    }
    steps = [
        normalized_inputs,
        *_build_result_steps(mapping, inline_matches),
        *_first_failure(mapping, join_matches),
    ]
    result_columns = [name for rule in mapping.rules for name in _result_names(rule)]
    error_columns = [_name("fault", rule) for rule in mapping.rules]
    outputs = cols([*raw_inputs, *result_columns, *error_columns, *FAILURE_COLUMNS])
    return _CompiledMapping(
        alias_columns(raw_inputs),
        per_join,
        [alias_columns(step) for step in steps],
        outputs,
    )


def _build_result_steps(
    mapping: Mapping, matches: dict[Rule, _RuleMatch]
) -> list[dict[str, Column]]:
    """Build two projections from the rule matches: the result columns, then the error columns."""
    results, errors = {}, {}
    for rule, match in matches.items():
        target_type = mapping.column(rule.target_column).type
        results[rule.target_column] = _rule_result(rule, match, target_type)
        errors[_name("fault", rule)] = _rule_error(rule, match, target_type)
        if rule.matches_cells:
            results[_name("unmatched", rule)] = match.unmatched
    return [results, errors]


def _name(prefix: str, rule: Rule) -> str:
    """Return the name of a rule's internal column. Preflight rejects target columns that start with an underscore."""
    return f"_{prefix}_{rule.target_column}"


def _result_names(rule: Rule) -> list[str]:
    return (
        [rule.target_column, _name("unmatched", rule)]
        if rule.matches_cells
        else [rule.target_column]
    )


def _raw_text(rule: Rule) -> Column:
    if rule.reads_source_column:
        return col(rule.source_column)
    if rule.rule_type == RuleType.EXPRESSION:
        # Splitting on the token leaves literal text at even indices and column names at odd ones.
        parts = enumerate(TEMPLATE_TOKEN.split(rule.expression_template or ""))
        return concat_ws("", *(col(part) if i % 2 else lit(part) for i, part in parts))
    return text_literal(
        rule.constant_value if rule.rule_type == RuleType.CONSTANT else None
    )


def _prepare_text(rule: Rule, raw: Column) -> Column:
    """Normalize the rule's raw text for matching or casting."""
    normalize = {RuleType.VALUE_MAP: coded, RuleType.LOOKUP: folded}.get(
        rule.rule_type, trimmed
    )
    return isolate_codegen(normalize(raw))


def _resolve_inline(rule: Rule) -> _RuleMatch:
    """Resolve a rule that needs no join, including a lookup whose table is missing."""
    text = col(_name("text", rule))
    if not rule.matches_cells:
        return _RuleMatch(text)
    if rule.rule_type == RuleType.LOOKUP or not rule.codes:
        return _RuleMatch(null("string"), text.isNotNull())
    value_map = map_from_arrays(
        text_array(rule.codes), text_array(map(trim_setting, rule.codes.values()))
    )
    return _RuleMatch(
        isolate_codegen(try_element_at(value_map, text)),
        text.isNotNull() & ~text.isin(*rule.codes),
    )


def _resolve_from_join(rule: Rule, key_rule: Rule, data_type: DataType) -> _RuleMatch:
    """Resolve a rule whose :func:`_entries` have been joined on the normalized text of ``key_rule``."""
    unmatched = (
        col(_name("text", key_rule)).isNotNull() & col(_name("hit", key_rule)).isNull()
    )
    return _RuleMatch(col(_name("found", rule)), unmatched, data_type)


def _group_by_join(mapping: Mapping, lookups: Lookups) -> tuple[_Join, ...]:
    """Group lookups and large value maps by join. Lookups that match on the same columns share a join."""
    groups = defaultdict(list)
    for rule in mapping.rules:
        if (
            rule.rule_type == RuleType.LOOKUP
            and lookups.get(rule.lookup_table) is not None
        ):
            groups[
                rule.source_column, rule.lookup_table, rule.lookup_match_column
            ].append(rule)
        elif (
            rule.rule_type == RuleType.VALUE_MAP and len(rule.codes) > MAX_INLINE_CODES
        ):
            groups[rule].append(rule)
    return tuple(map(tuple, groups.values()))


def _entries(spark: SparkSession, rules: _Join, lookups: Lookups) -> DataFrame:
    """Build one row per join key: the key, a flag distinguishing a null value from no match, and each rule's value."""
    key_rule = rules[0]
    if key_rule.rule_type == RuleType.LOOKUP:
        entries_df = _lookup_entries(lookups[key_rule.lookup_table], rules)
    else:
        records = (
            {"code": code, "hit": True, "to": trim_setting(value)}
            for code, value in key_rule.codes.items()
        )
        entries_df = create_local_df(
            spark, records, "code string, hit boolean, to string"
        )
    return entries_df.toDF(
        _name("text", key_rule),
        _name("hit", key_rule),
        *(_name("found", rule) for rule in rules),
    )


def _lookup_entries(df: DataFrame, rules: _Join) -> DataFrame:
    """Deduplicate a lookup table by normalized key, keeping the row with the highest id (the first column)."""
    string_columns = get_string_columns(df)
    row_id = df.columns[0]
    match_column = rules[0].lookup_match_column
    return_columns = [rule.lookup_return_column for rule in rules]
    aggs = (
        max_by(trimmed(col(name)) if name in string_columns else col(name), col(row_id))
        for name in return_columns
    )
    projected_df = coalesce_if_small(
        df.select(*cols(dict.fromkeys([row_id, match_column, *return_columns])))
    )
    return projected_df.groupBy(
        folded(casts.plain_text(col(match_column))).alias("_key")
    ).agg(lit(True), *aggs)


def _fallback(rule: Rule) -> str | None:
    """Return the default text for an unmatched cell, or ``None`` if the cell becomes null or fails."""
    return (
        trim_setting(rule.unmapped_default)
        if rule.matches_cells and rule.allow_unmapped
        else None
    )


def _needs_match(rule: Rule) -> bool:
    return rule.matches_cells and not rule.allow_unmapped


def _rule_result(rule: Rule, match: _RuleMatch, target_type: SqlType) -> Column:
    value = casts.cast_value(match.value, match.data_type, target_type)
    if value is not match.value:
        value = isolate_codegen(value)
    if fallback := _fallback(rule):
        return when(
            match.unmatched, casts.cast_text(lit(fallback), target_type)
        ).otherwise(value)
    return value


def _rule_error(rule: Rule, match: _RuleMatch, target_type: SqlType) -> Column:
    branches = []
    if _needs_match(rule):
        branches.append(
            (
                is_unmatched(rule),
                "lookup" if rule.rule_type == RuleType.LOOKUP else "unmapped",
            )
        )
    if target_type.kind is not TypeKind.TEXT:
        has_value = (
            match.value.isNotNull() | is_unmatched(rule)
            if _fallback(rule)
            else match.value.isNotNull()
        )
        branches.append((has_value & col(rule.target_column).isNull(), "cast"))
    return case_when(branches, null("string"))


def _first_failure(
    mapping: Mapping, joined_rules: Collection[Rule]
) -> list[dict[str, Column]]:
    """Build the two projections for ``FAILURE_COLUMNS``: find the first failing rule, then add its error details."""
    fallible_rules = [
        rule
        for rule in mapping.rules
        if _needs_match(rule)
        or mapping.column(rule.target_column).type.kind is not TypeKind.TEXT
    ]
    has_failed = [fault_of(rule).isNotNull() for rule in fallible_rules]
    error_values = [
        col(_name("refused", rule)) if rule in joined_rules else raw_column(rule)
        for rule in fallible_rules
    ]
    first_error = {
        "_failed_rule": isolate_codegen(
            case_when(zip(has_failed, range(len(fallible_rules))), null("int"))
        ),
        "error_kind": coalesce(*map(fault_of, fallible_rules), null("string")),
        "error_value": isolate_codegen(
            case_when(zip(has_failed, error_values), null("string"))
        ),
    }

    def get_for_failed_rule(values: list[str]) -> Column:
        return get(text_array(values), col("_failed_rule"))

    type_name = get_for_failed_rule(
        [_type_name(rule, mapping) for rule in fallible_rules]
    )
    lookup_name = get_for_failed_rule(
        [_lookup_source_name(rule) for rule in fallible_rules]
    )
    error_details = {
        "error_column": get_for_failed_rule(
            [rule.target_column for rule in fallible_rules]
        ),
        "error_reason": isolate_codegen(
            _format_reason(
                col("error_kind"), col("error_value"), type_name, lookup_name
            )
        ),
    }
    return [first_error, error_details]


def _type_name(rule: Rule, mapping: Mapping) -> str:
    return mapping.column(rule.target_column).sql_type


def _lookup_source_name(rule: Rule) -> str:
    return (
        f"{rule.lookup_table}.{rule.lookup_match_column}"
        if rule.rule_type == RuleType.LOOKUP
        else "the value map"
    )


def _format_reason(
    error_kind: Column, value: Column, type_name: Column, lookup_name: Column
) -> Column:
    cast_message = format_string("'%s' gives no valid %s", value, type_name)
    unmatched_message = format_string("'%s' is not in %s", value, lookup_name)
    return when(error_kind == "cast", cast_message).when(
        error_kind.isNotNull(), unmatched_message
    )
