"""Merge jobs that update a loaded target without appending duplicates.

Each job publishes its changes atomically, and rewrites only the target files that contain a changed
row. Invalid rows are quarantined, in which case the run is logged as FAIL.
The target must have an identity column.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from mapflow.errors import Problem, Rejected
from mapflow.frames import union_all
from mapflow.functions.columns import all_of, any_of, col, cols, alias_columns
from mapflow.functions.text import folded
from mapflow.jobs.runs import RowRange, Run, quarantine_table
from mapflow.operators import pairing
from mapflow.operators.ordering import deduplicate_by_key
from mapflow.operators.partitioning import (
    join_lookup,
    prune_lookup,
    anti_join_aggregated,
)
from mapflow.operators.rules import is_failed, is_valid
from mapflow.plans.binding import Plan, bind
from mapflow.plans.mapping import ROW_NO, Mapping
from mapflow.session import run_concurrently
from mapflow.sources.rewrites import Rewrite
from mapflow.sources.scratch import frees_scratch, materialize
from mapflow.sources.storage import WriteResult, file_location
from mapflow.sources.warehouse import Area, Warehouse
from mapflow.status import FAIL, PASS


def has_complete_key(mapping: Mapping) -> Column:
    """Return a condition that is true when all of the mapping's key columns are non-null."""
    return all_of(col(name).isNotNull() for name in mapping.key)


def get_valid_keyed_rows(run: Run) -> DataFrame:
    """Return the mapped columns and ``row_no`` of the valid rows that have a complete key."""
    mapping = run.plan.mapping
    return run.rows.filter(is_valid() & has_complete_key(mapping)).select(
        *cols(mapping.mapped_columns), ROW_NO
    )


@frees_scratch
def upsert(warehouse: Warehouse, mapping: Mapping | str) -> DataFrame:
    """Upsert a re-sent snapshot by key, preserving ids. Returns the new table with each row's ``merge_action``.

    Staged rows are deduplicated by key, keeping the last. Each is matched to the latest target row with that key,
    which is marked ``updated`` or ``unchanged``, or is ``inserted`` if there is no match. All other rows are ``kept``.
    """
    run = Run.begin("upsert", _bind_for_merge(warehouse, mapping))
    plan, mapping = run.plan, run.plan.mapping
    identity = mapping.identity
    action = col("_action")
    is_new = action == "inserted"
    is_update = action == "updated"
    actions_table = warehouse.table(Area.EVIDENCE, mapping.name, run.run_id, "actions")
    files = to_json(collect_set(when(is_update, col("_file"))))
    steps = (
        lambda: actions_table.replace(
            _match_to_target(run),
            updated=count_if(is_update),
            files=files,
            **RowRange.metrics(is_new),
        ),
        lambda: run.quarantine(has_complete_key(mapping)),
    )
    matched, quarantined_count = run_concurrently(warehouse.spark, steps)

    rewrite = Rewrite.of_files(
        warehouse.spark, plan.target_snapshot, set(json.loads(matched.metrics["files"]))
    )
    updated_count = matched.metrics["updated"]
    inserted_count = matched.metrics["new_rows"]
    output_dfs = (
        _apply_updates(rewrite.rows, matched.rows.filter(is_update), mapping),
        run.with_new_ids(matched, is_new),
    )
    _publish(
        plan,
        rewrite,
        (
            union_all(map(plan.as_target, output_dfs))
            if updated_count or inserted_count
            else None
        ),
    )
    _log_merge(
        run, quarantined_count, f"{updated_count} row(s) updated", inserted_count
    )
    actions_df = matched.rows.filter(~is_new).select(col(identity), action)
    merge_action = when(col(identity) > run.target.highest_id, "inserted").otherwise(
        coalesce(action, lit("kept"))
    )
    return plan.as_target(
        plan.target_table.read().join(actions_df, identity, "left"),
        merge_action=merge_action,
    )


@frees_scratch
def insert_missing(
    warehouse: Warehouse, mapping: Mapping | str, looked_up_by: str | None = None
) -> DataFrame:
    """Append the first staged row for each key missing from the target. Returns the new rows with their ``row_no``.

    To backfill a master table, set ``looked_up_by`` to a column to match on instead of the key. As in
    lookups, the comparison ignores case and surrounding whitespace.
    """
    run = Run.begin(
        "insert_missing", _bind_for_merge(warehouse, mapping, by=looked_up_by)
    )
    plan = run.plan
    key_exprs = [folded(col(looked_up_by))] if looked_up_by else cols(plan.mapping.key)
    join_keys = {f"_key_{i}": expr for i, expr in enumerate(key_exprs)}
    has_key = all_of(expr.isNotNull() for expr in key_exprs)
    deduplicated_df = deduplicate_by_key(
        run.rows.filter(is_valid() & has_key).withColumns(join_keys),
        list(join_keys),
        col(ROW_NO),
        last=False,
    )
    missing_df = plan.as_target(
        anti_join_aggregated(
            deduplicated_df, plan.target.withColumns(join_keys), list(join_keys)
        ),
        ROW_NO,
    )
    steps = (
        lambda: materialize(missing_df, **RowRange.metrics()),
        lambda: run.quarantine(has_key),
    )
    inserts, quarantined_count = run_concurrently(warehouse.spark, steps)
    part = plan.target_table.prepare(plan.as_target(run.with_new_ids(inserts), ROW_NO))
    plan.publish(part)
    _log_merge(
        run,
        quarantined_count,
        "rows that the target lacked were inserted",
        inserts.metrics["new_rows"],
    )
    return part.rows


@frees_scratch
def replace_by_parent(
    warehouse: Warehouse, mapping: Mapping | str, parent: str
) -> DataFrame:
    """Replace the target rows for each value of ``parent`` whose staged rows are all valid.

    Parents with a failed row are skipped, and listed in the quarantine with their row counts. Staged
    rows with a null parent are never loaded. Returns the new table, with ``is_new`` marking inserted rows.
    """
    plan = _bind_for_merge(warehouse, mapping, by=parent)
    run = Run.begin("replace_by_parent", plan)
    has_parent = col(parent).isNotNull()
    count_exprs = {"source_rows": count("*"), "failed_rows": count("error_kind")}
    parent_counts_df = materialize(
        run.rows.filter(has_parent)
        .groupBy(col(parent))
        .agg(*alias_columns(count_exprs))
    ).rows
    valid_parents_df = parent_counts_df.filter("failed_rows = 0").select(col(parent))

    def materialize_inserts() -> WriteResult:
        return materialize(
            join_lookup(run.rows, valid_parents_df, [parent], ROW_NO, "left_semi"),
            **RowRange.metrics(),
        )

    def quarantine_failures() -> int:
        quarantine_table(warehouse, plan.mapping.name, "held_back").replace(
            parent_counts_df.filter("failed_rows > 0")
        )
        return run.quarantine(has_parent)

    steps = (
        lambda: Rewrite.of_keys(plan.target_snapshot, valid_parents_df),
        materialize_inserts,
        quarantine_failures,
    )
    rewrite, inserts, quarantined_count = run_concurrently(warehouse.spark, steps)
    identity = plan.mapping.identity
    inserted_count = inserts.metrics["new_rows"]
    retained_df, deleted_df = (
        join_lookup(rewrite.rows, valid_parents_df, [parent], identity, how)
        for how in ("left_anti", "left_semi")
    )
    deleted_count = deleted_df.count()
    _publish(
        plan,
        rewrite,
        (
            union_all(map(plan.as_target, (retained_df, run.with_new_ids(inserts))))
            if inserted_count
            else None
        ),
    )
    _log_merge(
        run,
        quarantined_count,
        f"{deleted_count} row(s) replaced by {parent}",
        inserted_count,
        deleted_count,
    )
    return plan.as_target(
        plan.target_table.read(), is_new=col(identity) > run.target.highest_id
    )


@frees_scratch
def repair(warehouse: Warehouse, mapping: Mapping | str) -> DataFrame:
    """Apply the inserts, updates and deletes that reconcile the target with its extract.

    Rows without a complete key are ignored on both sides. Keys with a failed staged row are also
    skipped, since the extract is unreliable for them. The repaired table is published as a new version;
    the change set is written to the evidence area and returned.
    """
    run = Run.begin("repair", _bind_for_merge(warehouse, mapping))
    plan = run.plan
    identity = run.plan.mapping.identity

    def write_changes() -> WriteResult:
        is_insert = col("_change") == "insert"
        diff = materialize(_compute_changes(run), **RowRange.metrics(is_insert))
        dfs_with_ids = (diff.rows.filter(~is_insert), run.with_new_ids(diff, is_insert))
        changes_df = union_all(
            plan.as_target(df, ROW_NO, change_kind=col("_change"))
            for df in dfs_with_ids
        )
        count_exprs = {
            kind: count_if(col("change_kind") == kind)
            for kind in ("insert", "update", "delete")
        }
        return warehouse.table(
            Area.EVIDENCE, plan.mapping.name, run.run_id, "changes"
        ).replace(changes_df, **count_exprs)

    changes, quarantined_count = run_concurrently(
        warehouse.spark, (write_changes, run.quarantine)
    )
    changed_ids_df = changes.rows.filter("change_kind != 'insert'").select(
        col(identity)
    )
    rewrite = Rewrite.of_keys(plan.target_snapshot, changed_ids_df)
    retained_df = join_lookup(
        rewrite.rows, changed_ids_df, [identity], identity, "left_anti"
    )
    repaired_df = union_all(
        map(
            plan.as_target,
            (retained_df, changes.rows.filter("change_kind != 'delete'")),
        )
    )
    _publish(plan, rewrite, repaired_df if any(changes.metrics.values()) else None)
    inserted_count, updated_count, deleted_count = (
        changes.metrics[kind] for kind in ("insert", "update", "delete")
    )
    _log_merge(
        run,
        quarantined_count,
        f"{updated_count} row(s) updated",
        inserted_count,
        deleted_count,
    )
    return changes.rows


def _publish(plan: Plan, rewrite: Rewrite, df: DataFrame | None) -> None:
    """Replace the files selected for rewrite with ``df``. If it is None, nothing changed and no data is written."""
    if df is None:
        plan.publish(extent=plan.target_snapshot.extent)
    else:
        plan.publish(
            *rewrite.untouched,
            plan.target_table.prepare(df),
            superseded=rewrite.superseded,
        )


def _log_merge(
    run: Run,
    quarantined_count: int,
    message: str,
    inserted_count: int,
    deleted_count: int = 0,
) -> None:
    if quarantined_count:
        message += f"; {quarantined_count} row(s) set aside"
    run.log(FAIL if quarantined_count else PASS, message, inserted_count, deleted_count)


def _match_to_target(run: Run) -> DataFrame:
    """Return the last valid row per key, with its ``_action`` and the id and ``_file`` of the matching target row.

    Mapped columns are set to null for unchanged rows.
    """
    plan, mapping = run.plan, run.plan.mapping
    staged_df = get_valid_keyed_rows(run)
    row_id = col(mapping.identity)
    file_path = file_location() if plan.target_snapshot.parts else lit("")
    target_row = struct(
        row_id, file_path.alias("_file"), *cols(mapping.mapped_columns)
    ).alias("_held")
    candidates_df = prune_lookup(
        plan.target.select(*cols(mapping.key), target_row), staged_df, mapping.key
    )
    latest_target_df = candidates_df.groupBy(*cols(mapping.key)).agg(
        F.max("_held").alias("_held")
    )

    target_row = col("_held")
    is_changed = any_of(
        ~target_row[name].eqNullSafe(col(name)) for name in mapping.mapped_columns
    )
    match_exprs = {name: target_row[name] for name in (mapping.identity, "_file")}
    match_exprs["_action"] = (
        when(target_row.isNull(), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    incoming_df = deduplicate_by_key(staged_df, mapping.key, col(ROW_NO))
    value_exprs = {
        name: when(col("_action") != "unchanged", col(name))
        for name in mapping.mapped_columns
    }
    return (
        incoming_df.join(latest_target_df, list(mapping.key), "left")
        .withColumns(match_exprs)
        .withColumns(value_exprs)
        .drop("_held")
    )


def _apply_updates(
    existing_df: DataFrame, updates_df: DataFrame, mapping: Mapping
) -> DataFrame:
    """Overwrite the mapped columns of each existing row that has an update with the same id."""
    update_row = col("_sent")
    update_structs_df = updates_df.select(
        col(mapping.identity), struct(*cols(mapping.mapped_columns)).alias("_sent")
    )
    value_exprs = {
        name: when(update_row.isNull(), col(name)).otherwise(update_row[name])
        for name in mapping.mapped_columns
    }
    return existing_df.join(update_structs_df, mapping.identity, "left").withColumns(
        value_exprs
    )


def _compute_changes(run: Run) -> DataFrame:
    """Return unmatched and changed rows with their ``_change`` type and staged values (target values for deletes)."""
    mapping = run.plan.mapping
    target_df = run.plan.target
    key_exprs = cols(mapping.key)
    value_columns = [name for name in mapping.mapped_columns if name not in mapping.key]
    staged_df = get_valid_keyed_rows(run)
    keyed_target_df = target_df.filter(has_complete_key(mapping))
    pairs_df = pairing.pair_rows(
        staged_df, keyed_target_df, mapping.key, value_columns, mapping.identity
    )
    is_target_only = col(ROW_NO).isNull()
    changes_df = pairs_df.filter(pairing.outcome(pairs_df) != "matched").select(
        when(col("target_id").isNull(), "insert")
        .when(is_target_only, "delete")
        .otherwise("update")
        .alias("_change"),
        col("occurrence").alias("_occurrence"),
        ROW_NO,
        col("target_id").alias(mapping.identity),
        "key.*",
        *(
            when(is_target_only, col("actual")[name])
            .otherwise(col("expected")[name])
            .alias(name)
            for name in value_columns
        ),
    )
    failed_keys_df = run.rows.filter(is_failed()).select(*key_exprs).distinct()
    keys_df = union_all(
        [staged_df.select(*key_exprs), keyed_target_df.select(*key_exprs)]
    )
    changes_df = join_lookup(
        changes_df,
        failed_keys_df,
        mapping.key,
        "_occurrence",
        "left_anti",
        key_rows=keys_df,
    )
    unmapped_columns = [
        name for name in target_df.columns if name not in changes_df.columns
    ]
    if not unmapped_columns:
        return changes_df
    unmapped_values_df = target_df.select(*cols([mapping.identity, *unmapped_columns]))
    return join_lookup(
        materialize(changes_df).rows, unmapped_values_df, [mapping.identity], ROW_NO
    )


def _bind_for_merge(
    warehouse: Warehouse, mapping: Mapping | str, by: str | None = None
) -> Plan:
    """Build a plan that merges on the mapping's key, or on the ``by`` column if given."""
    plan = bind(warehouse, mapping, keyed=by is None)
    if plan.mapping.identity is None:
        raise Rejected(
            f"mapping {plan.mapping.name!r}", [Problem("no_identity_column")]
        )
    if by and by not in plan.mapping.mapped_columns:
        raise Rejected(
            f"mapping {plan.mapping.name!r}", [Problem("key_column_without_rule", by)]
        )
    if by is None and len(plan.mapping.key) == 1:
        # Repeated keys are expected in a merge, so disable the uniqueness check on the key.
        return replace(
            plan, mapping=plan.mapping.redefined(*plan.mapping.key, is_unique=False)
        )
    return plan
