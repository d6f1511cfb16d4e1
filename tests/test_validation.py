from dataclasses import replace
from decimal import Decimal

import pytest

from mapflow.errors import Rejected
from mapflow.jobs.evidence import EVIDENCE_SETS
from mapflow.jobs.load import load
from mapflow.jobs.logs import VALIDATION_LOG
from mapflow.jobs.validate import ExpectedDataset, validate
from mapflow.operators.checks import evaluate_checks
from mapflow.plans.binding import bind
from mapflow.plans.mapping import Check, Figure
from mapflow.sources.warehouse import Area
from tests.shop import ORDERS, stage_orders
from tests.support import create_df, overwrite_table, collect_sorted_tuples


def test_validation_passes_after_load_and_reports_duplicates_after_reload(shop):
    stage_orders(shop, ("a", "Ann", "1.50"), ("a", "Bo", "2"), (None, None, None))
    load(shop, ORDERS)
    first_result = validate(shop, ORDERS)
    assert (first_result.status, first_result.summary["matched_rows"]) == ("PASS", 3)
    assert (
        set(first_result.evidence.sets) == set(EVIDENCE_SETS)
        and first_result.evidence.findings().isEmpty()
    )

    load(shop, ORDERS)
    second_result = validate(shop, ORDERS)
    assert collect_sorted_tuples(second_result.evidence["duplicates"].drop("key")) == [
        ("code=(null)", 1, 2),
        ("code=a", 2, 4),
    ]
    log_columns = ("status", "orphan_rows", "duplicate_keys", "aggregates_failed")
    assert collect_sorted_tuples(VALIDATION_LOG.read(shop), *log_columns) == [
        ("FAIL", 3, 2, 2),
        ("PASS", 0, 0, 0),
    ]
    assert shop.locate("orders").version() == 2


@pytest.mark.parametrize(
    "orders, count, total",
    [
        ([], 0, "0"),
        (
            [("a", "Ann", "1.12345678"), ("b", "Nobody", "7"), ("c", "Bo", None)],
            2,
            "1.12345678",
        ),
    ],
    ids=["no rows", "a failed row"],
)
def test_expected_aggregates_are_computed_over_valid_rows_during_write(
    shop, orders, count, total
):
    stage_orders(shop, *orders)
    figures = ExpectedDataset.derive(bind(shop, ORDERS)).figures
    assert {figure.function: value for figure, value in figures.items()} == {
        "COUNT": count,
        "TOTAL": Decimal(total),
    }


def test_failed_declared_check_fails_validation_when_rows_match(shop):
    stage_orders(shop, ("a", "Ann", "1"))
    mapping = replace(ORDERS, columns=ORDERS.columns[1:])
    overwrite_table(
        shop, "orders", mapping.target_schema, [("a", 1, 1)], Area.PRODUCTION
    )
    check = Check(
        "one order each", Figure("COUNT", "orders"), Figure("COUNT", "customers")
    )
    summary = validate(shop, replace(mapping, checks=(check,))).summary
    assert (summary["status"], summary["matched_rows"]) == ("FAIL", 1)
    assert (summary["aggregates_run"], summary["aggregates_failed"]) == (3, 1)


@pytest.mark.parametrize(
    "key, problem",
    [((), "no validation key"), (("order_id",), "key column without rule")],
)
def test_rejects_mapping_without_usable_validation_key(shop, key, problem):
    stage_orders(shop)
    with pytest.raises(Rejected, match=problem):
        validate(shop, replace(ORDERS, key=key))


def test_evaluates_aggregate_checks(spark):
    tables = {
        "many": create_df(
            spark,
            "n bigint, text string, day date",
            [(1, "1.5"), (1, " "), (0, None), (None, "2")],
        ),
        "one": create_df(spark, "n decimal(20,0)", [(Decimal("9" * 20),)]),
        "none": create_df(spark, "n int", []),
    }
    expected = {
        Figure("COUNT", "many"): 4,
        Figure("SUM", "many", "n"): 2,
        Figure("AVG", "many", "n"): Decimal("0.66666667"),
        Figure("MIN", "many", "n"): 0,
        Figure("MAX", "many", "n"): 1,
        Figure("SUM", "many", "text"): Decimal("3.5"),
        Figure("VALUE", "one", "n"): Decimal("9" * 20),
        Figure("COUNT", "none"): 0,
        **dict.fromkeys(
            [
                Figure("VALUE", "many", "n"),
                Figure("SUM", "none", "n"),
                Figure("AVG", "none", "n"),
            ]
        ),
        **dict.fromkeys(
            [
                Figure("COUNT", "absent"),
                Figure("SUM", "many", "absent"),
                Figure("MAX", "many", "day"),
            ]
        ),
    }
    checks = [
        ("m", Check("c", figure, Figure("SUM", "many", "n"), Decimal(1)))
        for figure in expected
    ]
    results = collect_sorted_tuples(
        evaluate_checks(spark, checks, tables.get), "check_no", "left_value", "status"
    )
    expected_results = [
        (value, "PASS" if value is not None and abs(value - 2) <= 1 else "FAIL")
        for value in expected.values()
    ]
    assert [row[1:] for row in results] == expected_results


def test_aggregates_do_not_skip_invalid_or_overflowing_values(spark):
    rows = [
        (Decimal(5), Decimal(5), 5.0, "5", "5"),
        (Decimal(10**23), Decimal(10**35), float("nan"), "1e23", "x"),
    ]
    df = create_df(
        spark,
        "wide decimal(30,0), huge decimal(38,0), nan double, big string, bad string",
        rows,
    )
    baseline = Figure("MIN", "t", "huge")
    checks = [
        ("m", Check(name, Figure(agg_func, "t", name), baseline))
        for agg_func in ("SUM", "TOTAL")
        for name in df.columns
    ]
    results_df = evaluate_checks(spark, checks, {"t": df}.get)
    results = collect_sorted_tuples(
        results_df, "check_no", "left_value", "right_value", "status"
    )
    assert [row[1:] for row in results] == [
        (10**23 + 5, 5, "FAIL"),
        *[(None, 5, "FAIL")] * 4,
    ] * 2
