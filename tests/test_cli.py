"""End-to-end CLI tests that migrate a small share register from files to validated production tables.

All holders and trades are synthetic.
"""

import json
from dataclasses import dataclass, replace
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapflow.cli import main
from mapflow.cli.admin import LIST_QUERIES
from mapflow.plans.mapping import Check, Figure
from mapflow.plans.registry import Registry
from mapflow.queries.register import MAIN_MAPPINGS
from mapflow.share_register import LEDGER
from mapflow.sources.warehouse import Warehouse
from tests.odd_rows import sheet_row, build_workbook
from tests.shop import ORDERS
from tests.support import collect_sorted_tuples

ISIN = "XQ0000000017"
TRADES = [(i % 31, 12_000 if i else 11_000) for i in range(128)]
ISSUED_UNITS = sum(units for _, units in TRADES)


def build_holdings_extract():
    holdings = (
        (i, sum(units for holder, units in TRADES if holder == i)) for i in range(31)
    )
    return "\n".join(
        [
            "Holder,Identifier,Units,As Of Date",
            *(f"Holder {i},{ISIN},{units},31 Dec 2026" for i, units in holdings),
        ]
    )


def write_extracts(folder):
    issuer = {
        "Company Name": "Example Ltd",
        "Currency": "AUD",
        "Ticker": "EXA",
        "Exchange": "XEX",
        "ISIN": ISIN,
        "Shares Outstanding": f"{ISSUED_UNITS}.0",
        "Status": "Active",
        "Listing Date": "2026-01-01",
    }
    holder_attributes = cycle(
        ["INDIVIDUAL,AU,AUD,ACTIVE,EMAIL,RETAIL", "fund,nz,NZD,Dormant,POST,FOUNDATION"]
    )
    csv_extracts = {
        "holders": [
            "Holder Name,Holder Type,Residency Country,Currency,Holder Status,Communication Preference,"
            "Holder Category,Holder Reference Type,Holder Reference Number,Holder Name",
            *(
                f"Holder {i},{next(holder_attributes)},SRN,R{i},again"
                for i in range(100)
            ),
        ],
        "actions": [
            "Action ID,Identifier,Action Type,Ex Date,Record Date,Payment Date,Effective Date,DRP Price,"
            "$ per unit,stock split ratio",
            f"1,{ISIN},DIVIDEND,1/3/2026,2/3/2026,20/3/2026,,4.5,0.12,",
            *(f"{i},{ISIN},SPLIT,1/{i}/2026,,,2/{i}/2026,,,2" for i in (2, 3)),
        ],
        "trades": [
            "Txn ID,Identifier,Holder,TxnType,Units,Txn Date,Description",
            *(
                f'T{i},{ISIN},HOLDER {holder},BUY,{units},2026-02-01,"one, two"'
                for i, (holder, units) in enumerate(TRADES)
            ),
        ],
    }
    folder.mkdir()
    (folder / "issuer.xlsx").write_bytes(
        build_workbook(sheet_row(1, *issuer) + sheet_row(2, *issuer.values()))
    )
    for name, lines in csv_extracts.items():
        (folder / f"{name}.csv").write_text("\r\n".join(lines))


@dataclass
class Migration:
    home: Path
    warehouse: Warehouse
    capsys: pytest.CaptureFixture

    def run(self, *args, exit_code=0):
        assert main(["-w", self.warehouse.root, *map(str, args)]) == exit_code
        return "".join(self.capsys.readouterr())

    def file(self, name, text):
        (self.home / name).write_text(text)
        return self.home / name

    def counts(self, *tables):
        return [self.warehouse.read(name).count() for name in tables]


@pytest.fixture(scope="module")
def home(spark, data_dir, tmp_path_factory):
    """Set up a warehouse, register the main mappings and stage every extract except holdings."""
    home = tmp_path_factory.mktemp("migration")
    write_extracts(home / "landing")
    registry_rows = pq.read_table(
        data_dir / "sf0.001" / "mapping_registry.parquet"
    ).to_pylist()
    definitions = [
        mapping for mapping in registry_rows if mapping["mapping_name"] in MAIN_MAPPINGS
    ]
    (home / "mappings.json").write_text(json.dumps(definitions, default=str))
    table_routes = (
        "issuer=stg_companies",
        "holders=stg_shareholders",
        "actions=stg_corporate_actions",
        "trades=stg_transactions",
    )
    for command in (
        ["register", f"{home}/mappings.json"],
        ["setup"],
        [
            "ingest-folder",
            f"{home}/landing",
            *(f"--table={route}" for route in table_routes),
        ],
    ):
        assert main(["-w", f"{home}/warehouse", *command]) == 0
    return home


@pytest.fixture
def migration(spark, home, capsys):
    return Migration(home, Warehouse(spark, f"{home}/warehouse"), capsys)


def test_migrates_and_validates_share_register_end_to_end(migration):
    assert "no source table (stg_holdings)" in migration.run(
        "load", "holdings_to_prod", exit_code=2
    )
    assert "'company_to_prod' can run" in migration.run("preflight", exit_code=2)

    # Deliberately corrupt three values: a number, a date and a holder name.
    lines = build_holdings_extract().split("\n")
    lines[1:4] = [
        f"Holder 0,{ISIN},lots,31 Dec 2026",
        f"Holder 1,{ISIN},1,32/12/2026",
        f"Nobody,{ISIN},1,31 Dec 2026",
    ]
    output = migration.run(
        "ingest",
        migration.file("holdings.csv", "\n".join(lines)),
        "--table",
        "stg_holdings",
    )
    assert "column 4: 'As Of Date' is staged as as_of_date" in output
    output = migration.run(
        "chain", *reversed(MAIN_MAPPINGS), "--name", "go-live", exit_code=1
    )
    assert all(
        text in output
        for text in ("3 row(s) failed", "'lots'", "'32/12/2026'", "'Nobody'")
    )
    assert migration.counts("holdings") == [0]

    migration.run(
        "ingest",
        migration.file("holdings.csv", build_holdings_extract()),
        "--table",
        "stg_holdings",
    )
    assert "already published" in migration.run(
        "chain", *MAIN_MAPPINGS, "--name", "go-live"
    )
    assert migration.counts(
        "company_master", "shareholder_master", "corporate_actions", LEDGER, "holdings"
    ) == [
        1,
        100,
        3,
        128,
        31,
    ]
    assert collect_sorted_tuples(
        migration.warehouse.read(LEDGER), "sum(units)", "count(shareholder_id)"
    ) == [(ISSUED_UNITS, 128)]
    for name in MAIN_MAPPINGS[:-1]:
        migration.run("validate", name)

    # All rows and totals reconcile, but a declared check fails because the holdings are far larger than the trades.
    output = migration.run("validate", "holdings_to_prod", exit_code=1)
    assert [
        line.split("|")[3].strip() for line in output.splitlines() if "|FAIL" in line
    ] == ["mean parcel"]
    assert "matched rows        31" in output

    migration.run("load", "holdings_to_prod")
    assert "company_id=1 | shareholder_id=1" in migration.run(
        "validate", "holdings_to_prod", exit_code=1
    )
    assert "|new" in migration.run("diff", "holdings_to_prod")
    migration.run("evidence", "holdings_to_prod", migration.home / "for the client")
    assert len(list(migration.home.glob("for the client/*/*.csv"))) >= 8
    migration.run("merge", "holdings_to_prod", "--how", "repair")
    assert ISIN not in migration.run("view", "holdings", "--where", "holding_id > 31")
    assert ISIN in migration.run(
        "view", "holdings", "--where", "holding_id > 31", "--version", 3
    )
    assert "verified" in migration.run("key", "holdings_to_prod", "shareholder_id")
    assert "PASS" in migration.run("query", "holdings_vs_outstanding")


def test_exported_mapping_can_be_edited_and_registered(migration):
    assert "varchar(100)" in migration.run("draft", "stg_transactions", LEDGER)
    definition = json.loads(migration.run("export", "transactions_to_prod"))
    conflicting_path = migration.file(
        "revised.json", json.dumps({**definition, "target_table": "trade_copies"})
    )
    assert "refused" in migration.run("register", conflicting_path, exit_code=2)
    copy_path = migration.file(
        "revised.json",
        json.dumps(
            {**definition, "mapping_name": "copies", "target_table": "trade_copies"}
        ),
    )
    assert "created" in migration.run("register", copy_path)
    assert "BAD_SCHEMA" in migration.run(
        "load-files", "copies", migration.home / "landing", exit_code=1
    )


def test_landing_and_staging_can_be_inspected(migration, data_dir):
    assert "issuer.xlsx" in migration.run("inventory", migration.home / "landing")
    assert "Tab1" in migration.run("sheets", migration.home / "landing" / "issuer.xlsx")
    assert "231" in migration.run("watch", migration.home / "landing")
    migration.run("stage", data_dir / "sf0.001" / "ref_codes.parquet", "stg_codes")
    assert "currency_code" in migration.run("profile", "stg_codes")
    assert "Dormant" in migration.run("values", "stg_shareholders", "holder_status")
    assert "VALUE_MAP" in migration.run("precheck", "shareholders_to_prod")


@pytest.mark.parametrize("what", LIST_QUERIES)
def test_list_command_prints_table(migration, what):
    assert migration.run("list", what).startswith("+-")


def test_rejects_unknown_names_and_incomplete_mapping(migration):
    assert "not registered" in migration.run("validate", "nothing", exit_code=2)
    assert "totals_by_type" in migration.run("query", "nothing", exit_code=2)
    assert "unknown text column" in migration.run(
        "values", "stg_shareholders", "nothing", exit_code=2
    )
    assert "no table" in migration.run("profile", "nothing", exit_code=2)
    assert "nothing at" in migration.run(
        "ingest", migration.home / "nothing.csv", exit_code=2
    )
    assert "source_table" in migration.run(
        "register", migration.file("bad.json", '{"mapping_name": "x"}'), exit_code=2
    )


def test_warehouse_setup_from_existing_tables_and_reset(spark, data_dir, tmp_path):
    assert (
        main(["-w", str(tmp_path), "setup", "--from", str(data_dir / "sf0.001")]) == 0
    )
    source_row_count = pq.read_metadata(
        data_dir / "sf0.001" / "holdings.parquet"
    ).num_rows
    assert Warehouse(spark, str(tmp_path)).read("holdings").count() == source_row_count
    assert not list(tmp_path.glob("production/holdings/data"))

    assert main(["-w", str(tmp_path), "reset", "--yes"]) == 0
    holdings = Warehouse(spark, str(tmp_path)).locate("holdings")
    assert (holdings.read().count(), holdings.read(version=1).count()) == (
        0,
        source_row_count,
    )


def test_stream_loads_new_rows_and_unloads_to_csv(shop, tmp_path, capsys):
    migration = Migration(tmp_path, shop, capsys)
    input_dir = tmp_path / "inbox"
    Registry(shop).save(ORDERS)
    input_dir.mkdir()
    migration.run("stream-load", "orders", input_dir, exit_code=2)
    for row_no, customer in enumerate(["Ann", "Ghost"], 1):
        order = {"row_no": row_no, "code": "a", "customer": customer, "amount": "1.5"}
        pq.write_table(pa.Table.from_pylist([order]), input_dir / f"{row_no}.parquet")
        migration.run("stream-load", "orders", input_dir)
    assert "GHOST" in migration.run("stream-codes", "orders", input_dir)
    assert "unknown column" in migration.run(
        "stream-upsert", "orders", input_dir, "--as-of", "day", exit_code=2
    )

    assert "already exists" in migration.run("unload", "orders", input_dir, exit_code=2)
    migration.run(
        "unload",
        "orders",
        tmp_path / "handed over",
        "--format",
        "csv",
        "--option",
        "sep=;",
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("handed over/*.csv"))
        == "1;a;1;1.50\n"
    )


def test_reports_show_values_reasons_discarded_columns_and_omitted_count(
    shop, tmp_path, capsys
):
    migration = Migration(tmp_path, shop, capsys)
    Registry(shop).save(
        replace(ORDERS, source_table="orders", row_filter="code != 'skip'")
    )
    lines = [
        "Code,Customer,Amount,Colour",
        "skip,,,",
        "a,Ann,1.255,red",
        "b,Ghost,1,",
        "c,Bo,lots,",
        "d,Bo,more,",
    ]
    migration.run("ingest", migration.file("orders.csv", "\n".join(lines)))
    output = migration.run("--rows", 1, "load", "orders", exit_code=1)
    for text in (
        "discarded columns: colour",
        "1 row(s) would have been inserted",
        "|3     |2 ",
        "and 2 more",
    ):
        assert text in output
    assert "3 row(s) set aside" in migration.run(
        "merge", "orders", "--how", "upsert", exit_code=1
    )
    assert "'lots'" in migration.run("replay", "orders", "--name", "again", exit_code=1)

    output = migration.run("validate", "orders", exit_code=1).replace(" ", "")
    for text in (
        "|amount|1.255|1.26|",
        "'Ghost'isnotincustomers.name",
        "|code=a|NULL|1|2|",
    ):
        assert text in output


def test_checks_are_added_replaced_and_cleared(shop, tmp_path, capsys):
    migration = Migration(tmp_path, shop, capsys)
    Registry(shop).save(ORDERS)
    check = Check(
        "all there", Figure("COUNT", "stg_customers"), Figure("COUNT", "customers")
    )
    check_path = migration.file(
        "check.json", json.dumps(check.to_record(), default=str)
    )
    assert "PASS" in migration.run("checks", "orders", "--add", check_path)
    assert "repeated check label" in migration.run(
        "checks", "orders", "--add", check_path, exit_code=2
    )
    assert "all there" in migration.run(
        "checks", "orders", "--clear", "--add", check_path
    )
    migration.run("checks", "orders", "--clear")
    assert Registry(shop)["orders"] == ORDERS
