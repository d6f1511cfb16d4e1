"""Test Spark query plans, especially for the mapping pass used by every load and validation."""

import re

import pytest

from mapflow import Mapping, Rule, Warehouse
from mapflow.operators.profiling import cell_counts, first_distinct_values, profile_text
from mapflow.operators.rules import apply_rules
from mapflow.plans.binding import bind
from mapflow.queries.register import MAIN_MAPPINGS
from mapflow.sources.csv_files import parse_csv_files
from tests.support import create_df, physical_plan, settings, collect_sorted_tuples

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def register(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.001"))


def capture_explain(df, mode, capsys):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", MAIN_MAPPINGS)
def test_codegen_methods_stay_below_jit_size_limit(register, name, capsys):
    with settings(register.spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen_output = capture_explain(
            bind(register, name).assessed(), "codegen", capsys
        )
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", codegen_output)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_row_filter_is_pushed_down_and_unused_columns_are_pruned(register, capsys):
    plan = capture_explain(
        bind(register, "drp_to_prod").assessed(), "formatted", capsys
    )
    assert "EqualTo(txn_type,DRP)" in plan
    assert not any(
        name in plan for name in ("landed_at", "batch_id", "holder_category", "ticker")
    )


def test_small_lookups_use_broadcast_joins(register):
    plan = physical_plan(bind(register, "transactions_to_prod").assessed())
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_wide_mapping_reports_failure_in_last_column(spark):
    names = [f"day_{i}" for i in range(60)]
    source_df = create_df(
        spark,
        ", ".join(["row_no bigint", *(f"{name} string" for name in names)]),
        [(1, *["5 Jan 2026"] * 60), (2, *["5 Jan 2026"] * 59, "soon")],
    )
    mapping = Mapping.of(
        "wide", "source", "target", {Rule.direct(name): "date" for name in names}
    )
    failures = collect_sorted_tuples(
        apply_rules(source_df.repartition(1), mapping, {}),
        "error_column",
        "error_reason",
    )
    assert failures == [(None, None), ("day_59", "'soon' gives no valid date")]


def test_first_distinct_values_limits_rows_before_shuffle_or_sort(spark):
    values_df = first_distinct_values(
        spark.range(30_000, 0, -1, 2).selectExpr("lpad(id, 5, '0') AS code"), limit=2
    )
    upstream_plan = physical_plan(values_df).rpartition("MapInArrow")[2]
    assert "Exchange" not in upstream_plan and "Sort" not in upstream_plan
    assert collect_sorted_tuples(values_df) == [
        ("code", 1, "00001", True),
        ("code", 2, "00002", True),
    ]


def test_cell_counts_excludes_column_names_from_shuffle_keys(spark):
    tables = {
        "full": create_df(spark, "a string, b string", [("x", "x"), ("x", None)]),
        "empty": create_df(spark, "a string", []),
    }
    counts_df = cell_counts(tables)
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", physical_plan(counts_df)
    )
    assert "cell" in shuffle_keys and "name" not in shuffle_keys
    assert collect_sorted_tuples(counts_df) == [
        ("empty", "a", None, 0),
        ("full", "a", None, 0),
        ("full", "a", "x", 2),
        ("full", "b", None, 1),
        ("full", "b", "x", 1),
    ]


def test_profile_computes_min_max_without_grouped_sort_aggregate(spark):
    rows = [
        (" 1", None),
        ("1", " "),
        ("\U0001f600", ""),
        ("\uff5e", None),
        ("2026-01-05", None),
        (None, None),
    ]
    tables = {
        "full": create_df(spark, "a string, `b.c` string", rows),
        "empty": create_df(spark, "a string", []),
    }
    profile_df = profile_text(tables)
    assert not re.search(r"SortAggregate\(key=\[\w", physical_plan(profile_df))
    assert collect_sorted_tuples(profile_df) == [
        ("empty", "a", 0, 0, 0, None, None, None, 0, 0, 0, 0, 0),
        ("full", "a", 6, 1, 4, "1", "\U0001f600", 10, 2, 2, 2, 1, 1),
        ("full", "b.c", 6, 6, 0, None, None, None, 0, 0, 0, 0, 0),
    ]


def test_parsing_csv_without_records_returns_only_file_level_rows(register):
    files_df = register.read("landing_files")
    headers_df = parse_csv_files(files_df, with_records=False)
    assert collect_sorted_tuples(headers_df.drop("cells")) == collect_sorted_tuples(
        parse_csv_files(files_df).filter("NOT is_record").drop("cells")
    )
