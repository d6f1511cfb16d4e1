from dataclasses import replace
from datetime import datetime

import pytest
from pyspark import TaskContext

from mapflow.errors import Rejected
from mapflow.functions.columns import quote_identifier
from mapflow.jobs import merge
from mapflow.jobs.chain import rehearse, run_chain
from mapflow.jobs.deliveries import load_deliveries
from mapflow.jobs.load import load
from mapflow.jobs.logs import RUN_LOG, get_latest_per_mapping
from mapflow.jobs.replay import replay
from mapflow.jobs.runs import Run, quarantine_table
from mapflow.jobs.validate import validate
from mapflow.operators import partitioning
from mapflow.plans.binding import Plan, bind
from mapflow.plans.mapping import Check, Figure, Mapping, Rule, TargetColumn
from mapflow.sources.warehouse import Area
from tests.shop import CUSTOMERS, ORDER_SCHEMA, ORDERS, stage_orders
from tests.support import create_df, overwrite_table, collect_sorted_tuples


def quarantined(warehouse, *columns, kind="failures"):
    return collect_sorted_tuples(
        quarantine_table(warehouse, "orders", kind).read(), *columns
    )


def seed_production_orders(warehouse, *rows):
    overwrite_table(
        warehouse,
        "orders",
        f"{ORDERS.target_schema}, note string",
        rows,
        Area.PRODUCTION,
    )


def test_failed_load_quarantines_invalid_rows_and_rolls_back_until_fixed(shop):
    seed_production_orders(shop, (7, "old", 1, 1, "by hand"))
    stage_orders(
        shop,
        ("a", "ann", "not-a-number"),
        ("b", "Ghost", "2"),
        ("c", "Bo", "3"),
        ("d", "Bo", "1e9"),
    )
    assert load(shop, ORDERS).record["message"] == "rolled back; 3 row(s) failed"
    assert collect_sorted_tuples(shop.read("orders")) == [(7, "old", 1, 1, "by hand")]
    assert quarantined(shop, "row_no", "error_column", "error_reason") == [
        (10, "amount", "'not-a-number' gives no valid numeric(9,2)"),
        (20, "customer_id", "'Ghost' is not in customers.name"),
        (40, "(database)", "amount is too large for numeric(9,2)"),
    ]

    stage_orders(shop, ("a", "ann", "1"), ("b", " ", "2"))
    assert load(shop, ORDERS).status == "PASS"
    assert collect_sorted_tuples(shop.read("orders")) == [
        (7, "old", 1, 1, "by hand"),
        (8, "a", 1, 1, None),
        (9, "b", None, 2, None),
    ]
    assert quarantined(shop) == []
    counters = ("status", "source_rows", "inserted_rows", "failed_rows", "target_rows")
    assert collect_sorted_tuples(RUN_LOG.read(shop), *counters) == [
        ("FAIL", 4, 0, 3, 1),
        ("PASS", 2, 2, 0, 3),
    ]
    assert collect_sorted_tuples(
        get_latest_per_mapping(RUN_LOG.read(shop)),
        "status",
        "attempts",
        "failed_attempts",
    ) == [("PASS", 2, 1)]


def test_contiguous_extract_is_written_once_and_not_published_on_failure(shop):
    seed_production_orders(shop, (7, "old", 1, 1, "by hand"))
    overwrite_table(
        shop, "stg_orders", ORDER_SCHEMA, [(5, "b", "Ghost", "2"), (4, "a", "Ann", "1")]
    )
    failed_load = load(shop, ORDERS)
    assert collect_sorted_tuples(
        failed_load.report(), "row_no", "order_id", "error_kind"
    ) == [(4, None, None), (5, None, "lookup")]
    assert collect_sorted_tuples(shop.read("orders"), "order_id") == [(7,)]

    overwrite_table(
        shop, "stg_orders", ORDER_SCHEMA, [(5, "b", "Bo", "2"), (4, "a", "Ann", "1")]
    )
    successful_load = load(shop, ORDERS)
    assert successful_load.published is successful_load.run.assessed
    assert collect_sorted_tuples(shop.read("orders")) == [
        (7, "old", 1, 1, "by hand"),
        (8, "a", 1, 1, None),
        (9, "b", 2, 2, None),
    ]


def test_filtered_out_rows_do_not_fail_load(shop):
    stage_orders(shop, ("a", "Ghost", "x"))
    assert load(shop, replace(ORDERS, row_filter="code = 'A'")).status == "PASS"
    assert collect_sorted_tuples(shop.read("orders")) == []


def test_loads_target_without_identity_column(shop):
    stage_orders(shop, ("a", "Bo", "1"))
    load(shop, replace(ORDERS, columns=ORDERS.columns[1:]))
    assert collect_sorted_tuples(shop.read("orders")) == [("a", 2, 1)]


def test_invalid_mapping_is_rejected_with_all_problems(shop):
    stage_orders(shop)
    with pytest.raises(Rejected) as exc_info:
        load(
            shop,
            replace(
                ORDERS,
                rules=(Rule.direct("gone"), Rule.expression("code", "{code}{nope}")),
            ),
        )
    assert [problem.problem for problem in exc_info.value.problems] == [
        "unknown_target_column",
        "unknown_source_column",
        "unknown_token",
    ]
    assert not RUN_LOG.table(shop).exists()


def test_rejects_target_type_narrower_than_declared(shop):
    stage_orders(shop, ("a", "Ann", "1.25"))
    overwrite_table(
        shop, "orders", "order_id bigint, amount decimal(5,1)", [], Area.PRODUCTION
    )
    with pytest.raises(Rejected, match="target type differs for amount"):
        load(shop, ORDERS)


def test_task_retries_do_not_affect_counts_or_ids(shop, tmp_path, monkeypatch):
    # Avoid a shuffle so that the failing tasks are also the ones that count and write rows.
    monkeypatch.setattr(partitioning, "TASK_BYTES", 1 << 40)

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        yield from batches
        if task_context.attemptNumber() == 0:
            (tmp_path / f"died-{task_context.partitionId()}").touch()
            raise OSError("executor lost")

    ids_df = shop.spark.range(1, 60_001, numPartitions=2)
    staged_df = ids_df.selectExpr(
        "id AS row_no", "string(id) AS code", "'Bo' AS customer", "'1' AS amount"
    )
    run = Run.begin(
        "load",
        bind(
            shop,
            ORDERS,
            staged=staged_df.mapInArrow(fail_first_attempt, staged_df.schema),
        ),
    )
    assert len(list(tmp_path.glob("died-*"))) == 2
    assert run.source_rows == 60_000
    assert collect_sorted_tuples(
        run.prepare_good_rows().rows, "count(*)", "count_if(order_id = row_no)"
    ) == [(60_000, 60_000)]


def test_interrupted_chain_resumes_without_rerunning_completed_steps(shop, monkeypatch):
    stage_orders(shop, ("a", "Bo", "1"))
    branch = shop.branch("fresh", without=["customers"])
    original_publish = Plan.publish

    def interrupt_before_orders(plan, *args, **kwargs):
        if plan.mapping is ORDERS:
            raise InterruptedError
        original_publish(plan, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Plan, "publish", interrupt_before_orders)
        run_chain(branch, [CUSTOMERS, ORDERS], "go-live")
    assert branch.find("orders") is None

    resumed = run_chain(branch, [CUSTOMERS, ORDERS], "go-live")
    assert resumed["customers"] is None and resumed["orders"].status == "PASS"
    assert run_chain(branch, [CUSTOMERS, ORDERS], "go-live") == {
        "customers": None,
        "orders": None,
    }
    assert (
        branch.read("customers").count(),
        collect_sorted_tuples(branch.read("orders")),
    ) == (2, [(1, "a", 2, 1)])


def test_dry_run_quarantines_invalid_rows_without_modifying_production(shop):
    overwrite_table(
        shop,
        "stg_customers",
        "row_no bigint, name string",
        [(1, "A name too long"), (2, "Bo")],
    )
    stage_orders(shop, ("a", "A name too long", "1"), ("b", "Bo", "1.005"))
    dry_run = rehearse(shop, [CUSTOMERS, ORDERS])
    assert collect_sorted_tuples(
        dry_run.warehouse.read("orders"), "order_id", "customer_id"
    ) == [(1, 1)]
    assert dry_run.validations["customers"].summary["missing_rows"] == 1
    assert dry_run.validations["orders"].summary["mismatched_values"] == 1
    assert shop.find("orders") is None


def test_each_delivered_file_is_loaded_atomically(shop, any_size):
    contents = [
        b"Amount,Code,Extra,Customer\n1,skip,,Ghost\n2,late,,Bo\n",
        b"code,customer,amount\n" + b"".join(b"e%d,Ann,1\n" % i for i in range(9)),
        b"code,customer,amount\nf,Ann,1\ng,Ghost,1\n",
        b"code,amount\nh,1\n",
    ]
    rows = (
        (f"{i}.csv", "stg_orders", datetime(2026, 1, 9 - i), content)
        for i, content in enumerate(contents)
    )
    files_df = create_df(
        shop.spark,
        "file_path string, stage_table string, modified_at timestamp_ntz, file_bytes binary",
        rows,
    )
    outcomes_df = load_deliveries(
        shop, files_df, replace(ORDERS, row_filter="code != 'skip'")
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            outcomes_df, "file_path", "outcome", "first_id"
        )
    ] == [
        ("PASS", 10),
        ("PASS", 1),
        ("FAIL", None),
        ("BAD_SCHEMA", None),
    ]
    assert collect_sorted_tuples(shop.read("orders"), "order_id", "code") == [
        *((i + 1, f"e{i}") for i in range(9)),
        (10, "late"),
    ]
    assert quarantined(shop, "file_path", "record_no", kind="delivered_records") == [
        ("2.csv", 2)
    ]
    assert RUN_LOG.read(shop).count() == 3


def test_supports_arbitrary_target_column_names_and_types(warehouse, any_size):
    types = {
        "status": "boolean",
        "key": "integer",
        "value": "real",
        "count": "timestamp",
        "a.b `c`": "text",
    }
    columns = (
        TargetColumn("the id", "serial", is_identity=True),
        *(TargetColumn(*item) for item in types.items()),
    )
    mapping = Mapping(
        "odd / names", "in put", "out put", columns, tuple(map(Rule.direct, types))
    )
    mapping = replace(mapping, key=("key", "a.b `c`"))
    schema = ", ".join(
        ["row_no bigint", *(f"{quote_identifier(name)} string" for name in types)]
    )
    overwrite_table(
        warehouse,
        "in put",
        schema,
        [(2 * i, "yes", "7", "0.1", "2026-01-05 10:11", "x") for i in range(6)],
    )

    report_df = load(warehouse, mapping).report()
    assert collect_sorted_tuples(report_df, "`the id`", "status", "load_status")[
        -1
    ] == (6, True, "PASS")
    assert validate(warehouse, mapping).status == "PASS"
    assert set(
        collect_sorted_tuples(merge.upsert(warehouse, mapping), "merge_action")
    ) == {("kept",), ("unchanged",)}
    assert merge.repair(warehouse, mapping).isEmpty()


@pytest.fixture
def drifted(shop):
    seed_production_orders(
        shop,
        (1, "a", 1, 1, "first"),
        (2, "a", 1, 1, "second"),
        (3, "b", 2, 2, None),
        (4, "c", 2, 3, None),
        (6, None, None, 9, None),
    )
    stage_orders(
        shop,
        ("a", "Ann", "5"),
        ("d", "Ann", "6"),
        ("d", "Ann", "7"),
        ("c", "Bo", "bad"),
        ("", "", "8"),
    )
    return shop


def test_upsert_preserves_ids_and_unmapped_columns(drifted):
    merged_rows = collect_sorted_tuples(
        merge.upsert(drifted, ORDERS), "order_id", "amount", "note", "merge_action"
    )
    assert [row for row in merged_rows if row[3] != "kept"] == [
        (2, 5, "second", "updated"),
        (7, 7, None, "inserted"),
    ]
    assert quarantined(drifted, "row_no", "error_kind") == [
        (40, "cast"),
        (50, "no_key"),
    ]
    rows_before = collect_sorted_tuples(drifted.read("orders"))
    rerun_df = merge.upsert(drifted, ORDERS.redefined("code", is_unique=True))
    assert set(collect_sorted_tuples(rerun_df, "merge_action")) == {
        ("kept",),
        ("unchanged",),
    }
    assert collect_sorted_tuples(drifted.read("orders")) == rows_before


def test_insert_missing_is_idempotent(drifted):
    assert collect_sorted_tuples(
        merge.insert_missing(drifted, ORDERS), "order_id", "code", "amount"
    ) == [(7, "d", 6)]
    assert merge.insert_missing(drifted, ORDERS).isEmpty()
    assert drifted.read("orders").count() == 6


def test_replace_by_parent_skips_parent_with_invalid_row(drifted, any_size):
    merge.replace_by_parent(drifted, ORDERS, "customer_id")
    assert collect_sorted_tuples(drifted.read("orders"), "order_id", "amount") == [
        (3, 2),
        (4, 3),
        (6, 9),
        (7, 5),
        (8, 6),
        (9, 7),
    ]
    assert quarantined(drifted, kind="held_back") == [(2, 1, 1)]


def test_repair_is_idempotent_and_retains_previous_version(drifted):
    changes = collect_sorted_tuples(
        merge.repair(drifted, ORDERS), "order_id", "change_kind"
    )
    assert changes == [
        (1, "update"),
        (2, "delete"),
        (3, "delete"),
        (7, "insert"),
        (8, "insert"),
    ]
    repaired_rows = collect_sorted_tuples(
        drifted.read("orders"), "order_id", "amount", "note"
    )
    assert repaired_rows == [
        (1, 5, "first"),
        (4, 3, None),
        (6, 9, None),
        (7, 6, None),
        (8, 7, None),
    ]
    assert merge.repair(drifted, ORDERS).isEmpty()
    assert collect_sorted_tuples(
        drifted.locate("orders").read(version=1), "order_id"
    ) == [(1,), (2,), (3,), (4,), (6,)]


def test_insert_only_repair_does_not_rewrite_existing_parts(shop):
    seed_production_orders(shop, (1, "a", 1, 1, None))
    stage_orders(shop, ("a", "Ann", "1"), ("b", "Bo", "2"))
    (existing_part,) = shop.locate("orders").snapshot().parts
    merge.repair(shop, ORDERS)
    assert existing_part in shop.locate("orders").snapshot().parts
    assert collect_sorted_tuples(shop.read("orders"), "order_id", "code") == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize("job", ["upsert", "replace", "repair"])
def test_merge_does_not_rewrite_unaffected_parts(shop, job):
    seed_production_orders(shop, (1, "a", 1, 1, None))
    table = shop.locate("orders")
    table.append(
        create_df(
            shop.spark,
            table.snapshot().schema,
            [(2, "b", 2, 2, None), (3, None, None, 3, None)],
        )
    )
    unaffected_part, affected_part = table.snapshot().parts
    stage_orders(shop, ("a", "Ann", "bad"), ("b", "Bo", "9"))
    if job == "upsert":
        assert collect_sorted_tuples(merge.upsert(shop, ORDERS), "merge_action") == [
            ("kept",),
            ("kept",),
            ("updated",),
        ]
    elif job == "replace":
        assert collect_sorted_tuples(
            merge.replace_by_parent(shop, ORDERS, "customer_id"), "is_new"
        ) == [(False,), (False,), (True,)]
    else:
        assert collect_sorted_tuples(merge.repair(shop, ORDERS), "change_kind") == [
            ("update",)
        ]
    assert (
        unaffected_part in table.snapshot().parts
        and affected_part not in table.snapshot().parts
    )
    assert collect_sorted_tuples(table.read(), "code", "amount") == [
        (None, 3),
        ("a", 1),
        ("b", 9),
    ]
    assert collect_sorted_tuples(RUN_LOG.read(shop), "target_rows") == [(3,)]


@pytest.mark.parametrize("job", [merge.upsert, merge.repair], ids=["upsert", "repair"])
def test_merge_rewrites_only_files_with_changed_rows(shop, job):
    ids_df = shop.spark.range(1, 41, numPartitions=4)
    target_df = ids_df.selectExpr(
        "id AS order_id",
        "string(id) AS code",
        "1L AS customer_id",
        "1::decimal(9,2) AS amount",
    )
    target_df.write.parquet(f"{shop.root}/orders.parquet")
    stage_orders(
        shop, *((str(i), "Ann", "2" if i == 17 else "1") for i in range(1, 41))
    )
    files_before = set(shop.read("orders").inputFiles())
    job(shop, ORDERS)
    files_after = set(shop.read("orders").inputFiles())
    assert (len(files_before), len(files_before - files_after)) == (4, 1)
    assert collect_sorted_tuples(shop.read("orders"), "order_id", "amount") == [
        (i, 1 + (i == 17)) for i in range(1, 41)
    ]
    job(shop, ORDERS)
    assert set(shop.read("orders").inputFiles()) == files_after
    assert collect_sorted_tuples(RUN_LOG.read(shop), "status") == [("PASS",)] * 2


def test_merge_preserves_target_partition_column(shop):
    target_df = create_df(
        shop.spark, ORDERS.target_schema, [(1, "a", 1, 1), (2, "b", 1, 1)]
    )
    target_df.write.partitionBy("code").parquet(f"{shop.root}/orders.parquet")
    stage_orders(shop, ("a", "Ann", "5"))
    merge.upsert(shop, ORDERS)
    assert collect_sorted_tuples(shop.read("orders"), "code", "amount") == [
        ("a", 5),
        ("b", 1),
    ]


def test_merge_with_quarantined_rows_is_logged_as_failed(drifted):
    for job in (merge.insert_missing, merge.upsert, merge.repair):
        job(drifted, ORDERS)
    merge.replace_by_parent(drifted, ORDERS, "customer_id")
    assert (
        collect_sorted_tuples(
            RUN_LOG.read(drifted), "status", "message LIKE '%row(s) set aside'"
        )
        == [("FAIL", True)] * 4
    )


def test_staging_tables_do_not_shadow_production_tables(shop):
    create_df(shop.spark, ORDERS.target_schema, [(7, "old", 1, 1)]).write.parquet(
        f"{shop.root}/orders.parquet"
    )
    overwrite_table(shop, "orders", ORDER_SCHEMA, [(1, "a", "Bo", "2")])
    overwrite_table(
        shop,
        "customers",
        "row_no bigint, name string, customer_id string",
        [(1, "Bo", "99")],
    )
    check = Check(
        "one was there", Figure("COUNT", "staging.orders"), Figure("COUNT", "orders")
    )
    mapping = replace(ORDERS, source_table="orders", checks=(check,))
    assert load(shop, mapping).status == "PASS"
    assert collect_sorted_tuples(shop.read("orders")) == [
        (7, "old", 1, 1),
        (8, "a", 2, 2),
    ]
    assert shop.table_names() == [
        "customers",
        "staging.customers",
        "orders",
        "staging.orders",
        "stg_customers",
    ]
    check_results = collect_sorted_tuples(
        validate(shop, mapping, "code = 'a'").evidence["aggregates"],
        "layer",
        "check_no",
        "variance",
    )
    assert check_results == [("declared", 1, -1), ("derived", 1, 0), ("derived", 2, 0)]

    staging_lookup_mapping = mapping.revised(
        lambda rule: replace(rule, lookup_table="staging.customers"), "customer_id"
    )
    assert collect_sorted_tuples(
        rehearse(shop, [staging_lookup_mapping]).warehouse.read("orders")
    ) == [(1, "a", 99, 2)]
    assert (
        load(shop.branch("no master", without=["customers"]), mapping).record[
            "lookup_failures"
        ]
        == 1
    )
    with pytest.raises(Rejected, match="target in staging"):
        load(shop, replace(mapping, target_table="staging.orders"))


def test_replay_loads_quarantined_rows_exactly_once_after_interruption(
    shop, monkeypatch
):
    stage_orders(shop, ("a", "Cy", "1"), ("b", "Ann", "1"), ("c", "Di", "1"))
    assert collect_sorted_tuples(
        replay(shop, ORDERS, "go"), "customer", "error_kind"
    ) == [("Cy", "lookup"), ("Di", "lookup")]

    def add_customers(*names):
        overwrite_table(
            shop, "stg_customers", "row_no bigint, name string", enumerate(names)
        )
        return collect_sorted_tuples(
            merge.insert_missing(shop, CUSTOMERS, looked_up_by="name"),
            "customer_id",
            "name",
        )

    def interrupt(*args, **kwargs):
        raise InterruptedError

    assert add_customers("ANN", "CY", "cy") == [(3, "CY")]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "log", interrupt)
        replay(shop, ORDERS, "go")
    add_customers("Di")
    assert collect_sorted_tuples(replay(shop, ORDERS, "go"), "customer") == [("Di",)]
    assert replay(shop, ORDERS, "go").isEmpty() and replay(shop, ORDERS, "go").isEmpty()
    assert collect_sorted_tuples(
        shop.read("orders"), "order_id", "code", "customer_id"
    ) == [(1, "b", 1), (2, "a", 3), (3, "c", 4)]
