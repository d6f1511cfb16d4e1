"""Test that multi-step jobs reuse work on shared tables and match the results of running each step separately."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mapflow import Mapping, Registry, Rule, load, validate
from mapflow.errors import Rejected
from mapflow.jobs import runs
from mapflow.jobs.chain import rehearse
from mapflow.jobs.evidence import EVIDENCE_SETS
from mapflow.jobs.load import load_each_in_branch
from mapflow.jobs.validate import validate_all_mappings
from mapflow.operators import checks, pairing, partitioning
from mapflow.operators.partitioning import KeySkewBound
from mapflow.plans import binding
from mapflow.plans.mapping import Check, Figure
from mapflow.sources.scratch import materialize, scratch_scope
from mapflow.sources.sharing import compute_once, shared_results
from mapflow.sources.warehouse import Area
from tests.shop import CUSTOMERS, ORDER_SCHEMA, ORDERS, stage_orders
from tests.support import overwrite_table, collect_sorted_tuples

# Synthetic orders covering null and duplicate keys, a duplicate row, rounding, overflow, and lookup and cast failures.
EDGE_CASE_ORDERS = [
    (1, "a", "Ann", "1.005"),
    (2, None, "Bo", "2"),
    (3, None, None, None),
    (4, "a", "Bo", "4"),
    (5, "b", "Ghost", "5"),
    (6, "c", "Ann", "six"),
    (7, "d", "Ann", "1e12"),
    (8, "e", "Bo", "8"),
    (8, "e", "Bo", "8"),
]


def spy_on(monkeypatch, target, name):
    """Patch a function with a spy and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def record_call(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, record_call)
    return calls


def extract_counters(record):
    run_metadata_fields = ("run_id", "evidence_path", "started_at", "finished_at")
    return {
        name: value for name, value in record.items() if name not in run_metadata_fields
    }


def assert_same_evidence(actual, expected):
    assert extract_counters(actual.summary) == extract_counters(expected.summary)
    for name in set(EVIDENCE_SETS) - {"summary"}:
        actual_df = actual.evidence[name]
        expected_df = expected.evidence[name]
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


@pytest.mark.parametrize(
    ("mapping", "orders", "total"),
    [
        (ORDERS, EDGE_CASE_ORDERS, Decimal("23.01")),
        (ORDERS, EDGE_CASE_ORDERS[:4], Decimal("7.01")),
        (ORDERS, [], None),
        (
            replace(ORDERS, row_filter="customer <> 'Bo'", key=("amount",)),
            EDGE_CASE_ORDERS,
            Decimal("1.01"),
        ),
        (
            ORDERS.redefined("code", is_unique=True, is_required=True),
            EDGE_CASE_ORDERS[:2] + EDGE_CASE_ORDERS[3:8],
            Decimal("9.01"),
        ),
    ],
    ids=["odd", "clean", "empty", "filtered with a rounded key", "unique with gaps"],
)
def test_dry_run_applies_rules_once_and_matches_standalone_validation(
    shop, monkeypatch, mapping, orders, total
):
    overwrite_table(shop, "stg_orders", ORDER_SCHEMA, orders)
    apply_rules_calls = spy_on(monkeypatch, binding, "apply_rules")
    dry_run = rehearse(shop, [mapping])
    assert len(apply_rules_calls) == 1
    assert dry_run.loads["orders"].total("amount") == total
    assert_same_evidence(
        dry_run.validations["orders"], validate(dry_run.warehouse, mapping)
    )


def test_dry_run_reapplies_rules_if_lookup_table_is_loaded_later(shop):
    stage_orders(shop, ("a", "Ann", "1"))
    dry_run = rehearse(shop, [ORDERS, CUSTOMERS])
    summary = dry_run.validations["orders"].summary
    assert dry_run.loads["orders"].record["lookup_failures"] == 1
    assert (summary["derivation_errors"], summary["missing_rows"]) == (0, 1)


def test_dry_run_reapplies_rules_if_mapping_appends_to_own_lookup_table(shop):
    overwrite_table(
        shop,
        "stg_referrals",
        "row_no bigint, name string, sponsor string",
        [(1, "Cy", "Bo"), (2, "Di", "Cy")],
    )
    sponsor_rule = Rule.lookup(
        "sponsor_id", "sponsor", "customers", "name", "customer_id"
    )
    rules = {Rule.direct("name"): "text", sponsor_rule: "bigint"}
    referrals = Mapping.of(
        "referrals", "stg_referrals", "customers", rules, "customer_id", key=("name",)
    )
    dry_run = rehearse(shop, [CUSTOMERS, referrals])
    summary = dry_run.validations["referrals"].summary
    assert dry_run.loads["referrals"].total("sponsor_id") == 2
    assert (
        summary["derivation_errors"],
        summary["matched_rows"],
        summary["missing_rows"],
    ) == (0, 1, 1)


def test_batch_validation_computes_each_aggregate_once(shop, monkeypatch):
    overwrite_table(shop, "stg_orders", ORDER_SCHEMA, EDGE_CASE_ORDERS)
    load(shop, ORDERS, set_aside=True)
    balance_check = Check(
        "balance",
        Figure("SUM", "orders", "amount"),
        Figure("COUNT", "customers"),
        Decimal("21.01"),
    )
    missing_input_check = Check(
        "absent", Figure("MAX", "orders", "nothing"), Figure("COUNT", "nowhere")
    )
    mappings = [
        replace(CUSTOMERS, checks=(balance_check,)),
        replace(ORDERS, checks=(balance_check, missing_input_check)),
        replace(
            ORDERS,
            name="of_bo",
            row_filter="customer = 'Bo'",
            key=("customer_id", "code"),
        ),
        replace(ORDERS, name="unloaded", target_table="archive"),
    ]
    Registry(shop).update(*mappings, replace(ORDERS, name="keyless", key=()))
    aggregate_calls = spy_on(monkeypatch, checks, "aggregate_of")
    batch_results = validate_all_mappings(shop)
    aggregates = [aggregate for aggregate, *_ in aggregate_calls]
    assert balance_check.left in aggregates and len(aggregates) == len(set(aggregates))
    assert (
        isinstance(batch_results["keyless"], Rejected)
        and batch_results["customers"]["status"] == "PASS"
    )
    for mapping in mappings:
        assert extract_counters(batch_results[mapping.name]) == extract_counters(
            validate(shop, mapping).summary
        )


def test_cached_result_is_scoped_to_context_and_table_version(shop):
    def collect_customers():
        return compute_once(DataFrame.collect, shop.read("customers"))

    with shared_results():
        assert collect_customers() is collect_customers()
        overwrite_table(
            shop,
            "customers",
            "customer_id bigint, name string",
            [(3, "Cy")],
            Area.PRODUCTION,
        )
        latest_rows = collect_customers()
    assert latest_rows == [(3, "Cy")]
    with shared_results():
        assert collect_customers() is not latest_rows


@pytest.mark.parametrize("hot_side", [None, "expected", "actual"])
def test_validation_counts_keys_only_if_skew_is_possible(
    spark, shop, as_if_huge, monkeypatch, hot_side
):
    def generate_codes(side):
        return enumerate(
            None if side == hot_side and i % 5 == 0 else f"c{i}" for i in range(10_000)
        )

    overwrite_table(
        shop,
        "stg_orders",
        ORDER_SCHEMA,
        [(*order, None, None) for order in generate_codes("expected")],
    )
    overwrite_table(
        shop,
        "orders",
        "order_id bigint, code string",
        generate_codes("actual"),
        Area.PRODUCTION,
    )
    rollup_calls = spy_on(monkeypatch, type(spark.range(0)), "rollup")
    materialize_calls = spy_on(monkeypatch, pairing, "materialize")
    summary = validate(shop, replace(ORDERS, rules=(Rule.direct("code"),))).summary
    assert len(rollup_calls) == len(materialize_calls) == (1 if hot_side else 0)
    assert (
        summary["missing_rows"] == summary["orphan_rows"] == (2000 if hot_side else 0)
    )


@pytest.mark.parametrize(
    ("key", "fullest"),
    [
        ("id", 1),
        ("id % 2", 20_000),
        ("id % 8", 5000),
        ("IF(id % 20 = 0, NULL, id)", 2000),
    ],
)
def test_skew_bound_covers_most_frequent_key_in_filtered_rows(spark, key, fullest):
    df = spark.range(80_000).selectExpr("id", f"IF(id < 40000, {key}, 7) AS key")
    bound = KeySkewBound(
        *df.agg(*KeySkewBound.metrics(["key"], col("id") < 40_000).values()).first()
    )
    assert (
        bound.keyed_rows == 40_000
        and fullest <= bound.fullest_key <= 8 * fullest + 1000
    )


@pytest.mark.parametrize(
    ("orders", "room"),
    [(EDGE_CASE_ORDERS, 10_000), (EDGE_CASE_ORDERS, 200), ([], 10_000)],
    ids=["odd", "lookup too large to broadcast", "empty"],
)
def test_branch_loads_materialize_and_measure_each_table_once(
    shop, monkeypatch, orders, room
):
    monkeypatch.setattr(partitioning, "SMALL_BYTES", -1)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", room)
    customers = [(1, "Ann"), (2, "Bo"), (2, "Bo"), (3, None), (4, " ann"), (5, "Cy")]
    overwrite_table(
        shop, "customers", "customer_id bigint, name string", customers, Area.PRODUCTION
    )
    overwrite_table(
        shop, "orders", ORDERS.target_schema, [(7, "old", 1, None)] * 2, Area.PRODUCTION
    )
    overwrite_table(shop, "stg_orders", ORDER_SCHEMA, orders)
    party_rules = {
        Rule.lookup(target, source, "customers", "name", "customer_id").with_fallback(
            None
        ): "bigint"
        for target, source in (("payer_id", "customer"), ("agent_id", "code"))
    }
    mappings = [
        ORDERS,
        replace(ORDERS, name="of_bo", row_filter="customer = 'Bo'"),
        Mapping.of("parties", "stg_orders", "parties", party_rules),
    ]
    Registry(shop).update(*mappings)
    materialize_calls = spy_on(monkeypatch, partitioning, "materialize")
    row_range_calls = spy_on(monkeypatch, runs.RowRange, "measure")
    extent_calls = spy_on(monkeypatch, runs, "_scan_extent")
    batch_results = load_each_in_branch(shop, "together")
    lookup_files = shop.read("customers").inputFiles()
    assert (
        sum(df.inputFiles() == lookup_files for (df,) in materialize_calls)
        == len(row_range_calls)
        == len(extent_calls)
        == 1
    )

    for mapping in mappings:
        batch_branch, standalone_branch = (
            shop.branch(trial, mapping.name) for trial in ("together", "alone")
        )
        assert extract_counters(batch_results[mapping.name]) == extract_counters(
            load(standalone_branch, mapping).record
        )
        assert collect_sorted_tuples(
            batch_branch.read(mapping.target_table)
        ) == collect_sorted_tuples(standalone_branch.read(mapping.target_table))


def test_shared_materialization_outlives_step_scope_and_is_deleted_after_job(
    spark, shop
):
    with scratch_scope(spark), shared_results():
        with scratch_scope(spark):
            materialized = compute_once(materialize, shop.read("customers"))
        assert materialized.rows.count() == 2
    assert not shop.fs.exists(materialized.path)
