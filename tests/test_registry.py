import json
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from mapflow import share_register
from mapflow.errors import ConcurrentModificationError, Rejected
from mapflow.jobs.logs import LOGS
from mapflow.jobs.setup import CODES_SCHEMA, Seed, set_up
from mapflow.jobs.validate import validate_and_save_key
from mapflow.plans.binding import bind
from mapflow.plans.dependencies import (
    sort_by_dependencies,
    independent_groups,
    plan_load_steps,
)
from mapflow.plans.drafting import draft_mapping
from mapflow.plans.mapping import Check, Figure, Mapping, Rule, TargetColumn
from mapflow.plans.preflight import find_filter_problems
from mapflow.plans.registry import Registry, read_registry_table
from mapflow.sources.warehouse import Area
from tests.shop import CUSTOMERS, ORDERS, stage_orders
from tests.support import create_df, overwrite_table, collect_sorted_tuples

MAPPING_WITH_CHECKS = replace(
    ORDERS,
    checks=(
        Check(
            "total",
            Figure("SUM", "orders", "amount"),
            Figure("COUNT", "customers"),
            Decimal("0.5"),
        ),
    ),
)


def test_mapping_round_trips_through_json_and_registry(shop):
    mapping = MAPPING_WITH_CHECKS.revised(
        lambda rule: Rule.translate("code", "code", [("a", None)]).with_fallback("?"),
        "code",
    )
    assert (
        Mapping.from_record(json.loads(json.dumps(mapping.to_record(), default=str)))
        == mapping
    )
    assert Registry(shop).save(mapping) == "created"
    assert Registry(shop)["orders"] == mapping


def test_save_replaces_by_name_and_rejects_collisions(shop):
    stage_orders(shop)
    registry = Registry(shop)
    registry.save(replace(MAPPING_WITH_CHECKS, row_filter="code = 'a'"))
    assert (
        registry.save(
            Mapping(
                "orders",
                "stg_orders",
                "orders",
                rules=(Rule.expression("code", "#{amount}"),),
            )
        )
        == "replaced"
    )
    assert registry.save(replace(CUSTOMERS, name="orders")) == "refused"
    assert Registry(shop).mappings(source_table="stg_orders") == [
        replace(MAPPING_WITH_CHECKS, rules=(Rule.expression("code", "#{amount}"),))
    ]
    assert collect_sorted_tuples(read_registry_table(shop), "discarded") == [
        (["code", "customer"],)
    ]


def test_draft_mapping_with_unresolved_columns_is_rejected(shop):
    stage_orders(shop)
    overwrite_table(shop, "orders", ORDERS.target_schema, [], Area.PRODUCTION)
    draft = draft_mapping(shop, "stg_orders", "orders")
    assert (draft.identity, draft.target_schema) == ("order_id", ORDERS.target_schema)
    with pytest.raises(Rejected, match="unknown rule type for customer_id"):
        bind(shop, draft)
    assert (
        draft.revised(lambda _: ORDERS.rule("customer_id"), "customer_id").rules
        == ORDERS.rules
    )


def test_stale_registry_does_not_overwrite_newer_version(shop):
    stale_registry = Registry(shop)
    Registry(shop).save(ORDERS)
    with pytest.raises(ConcurrentModificationError):
        stale_registry.save(CUSTOMERS)


def test_value_map_update_preserves_other_pairs():
    rule = Rule.translate("t", "s", [("a", "1"), ("b", "2"), ("c", "3")]).with_pairs(
        [("b", "9"), ("d", None)], remove=["c"]
    )
    assert rule.codes == {"A": "1", "B": "9", "D": None}


def test_key_is_validated_before_saving(shop):
    Registry(shop).save(MAPPING_WITH_CHECKS)
    overwrite_table(
        shop,
        "orders",
        ORDERS.target_schema,
        [(1, None, 1, 1), (2, None, 1, 2)],
        Area.PRODUCTION,
    )
    assert validate_and_save_key(shop, "orders", ["code"]) == ("warning", 1, [])
    assert validate_and_save_key(shop, "orders", ["customer_id", "amount"]) == (
        "verified",
        0,
        ["amount"],
    )
    assert validate_and_save_key(shop, "orders", ["order_id"]) == ("refused", None, [])
    assert Registry(shop)["orders"] == replace(
        MAPPING_WITH_CHECKS, key=("customer_id", "amount")
    )


@pytest.mark.parametrize(
    "text",
    [
        "nope = 'x'",
        "count(*) > 1",
        "a IN (SELECT 'x')",
        "EXISTS (SELECT 1)",
        "rand() < 0.5",
        "a =",
        "a",
        "rank() OVER (ORDER BY a) = 1",
    ],
)
def test_invalid_filters_are_rejected(spark, text):
    assert [
        problem.problem
        for problem in find_filter_problems(create_df(spark, "a string", []), text)
    ] == ["invalid_filter"]


def test_filter_allows_sql_inside_string_literals(spark):
    assert (
        find_filter_problems(
            create_df(spark, "a string", []),
            "a IN ('(SELECT 1)', 'count(*)') OR a IS NULL",
        )
        == []
    )


def test_invalid_mapping_definitions_are_rejected(shop):
    stage_orders(shop)
    rules = (
        Rule("code", "GUESS"),
        Rule.direct("code"),
        Rule.lookup("customer_id", "customer", "customers", "nick", "customer_id"),
    )
    with pytest.raises(Rejected) as exc_info:
        bind(
            shop,
            replace(
                ORDERS, columns=(*ORDERS.columns, TargetColumn("row_no")), rules=rules
            ),
        )
    problems = [problem.problem for problem in exc_info.value.problems]
    assert problems == [
        "reserved_column_name",
        "unknown_rule_type",
        "second_rule",
        "unknown_lookup_column",
    ]


def build_lookup_mapping(name, *tables):
    return Mapping(
        name,
        "source",
        name,
        rules=tuple(Rule.lookup(table, "cell", table, "a", "b") for table in tables),
    )


def test_dependency_ordering_and_cycle_detection():
    a = build_lookup_mapping("a", "codes", "a")
    b = build_lookup_mapping("b", "a")
    c = build_lookup_mapping("c", "a", "b")
    cyclic = [
        build_lookup_mapping("x", "y"),
        build_lookup_mapping("y", "x", "a"),
        build_lookup_mapping("z", "x"),
    ]
    steps = [step[2:] for step in plan_load_steps([a, b, c, *cyclic])]
    assert steps == [
        (0, 1, False),
        (1, 2, False),
        (2, 3, False),
        (2, None, True),
        (2, None, True),
        (3, None, False),
    ]
    assert sort_by_dependencies([c, a, b]) == [a, b, c]
    assert independent_groups([a, cyclic[2], b, c]) == [[a, cyclic[2]], [b], [c]]
    with pytest.raises(Rejected, match="dependency cycle"):
        sort_by_dependencies(cyclic)


def test_set_up_is_idempotent(shop):
    Registry(shop).update(CUSTOMERS, ORDERS)
    overwrite_table(
        shop, "ref_codes", CODES_SCHEMA, [(5, "AUD", None, "kept")], Area.REFERENCE
    )
    seeds = [Seed("currency_code", code) for code in ("AUD", "aud", "NZD", "NZD")] + [
        Seed("country_code", "AUD")
    ]
    assert (set_up(shop, seeds), set_up(shop, seeds)) == ([6, 7, 8], [])
    assert collect_sorted_tuples(shop.read("ref_codes")) == [
        (5, "AUD", None, "kept"),
        (6, "aud", None, None),
        (7, "NZD", None, None),
        (8, None, "AUD", None),
    ]
    assert (shop.read("customers").count(), shop.read("orders").count()) == (2, 0)
    assert all(log.table(shop).exists() for log in LOGS)


def test_bundled_mappings_match_sample_registry(data_dir):
    records = pq.read_table(
        data_dir / "sf0.001" / "mapping_registry.parquet"
    ).to_pylist()
    sample_mappings = {
        record["mapping_name"]: Mapping.from_record(record) for record in records
    }
    for mapping in share_register.MAPPINGS:
        assert replace(mapping, checks=()) == replace(
            sample_mappings[mapping.name], checks=()
        )


def test_set_up_does_not_overwrite_modified_mapping(warehouse):
    modified_mapping = replace(ORDERS, row_filter="code != ''")
    Registry(warehouse).save(modified_mapping)
    set_up(warehouse, mappings=[CUSTOMERS, ORDERS])
    assert Registry(warehouse).mappings() == [CUSTOMERS, modified_mapping]
    assert warehouse.read("customers").isEmpty()
