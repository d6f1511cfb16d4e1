"""Test each query that has reference SQL against hand-computed results on a small synthetic share register."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapflow.plans.mapping import Mapping, Rule
from mapflow.queries import all_queries
from mapflow.queries.reference_sql import list_sql_queries
from tests.support import TABLES, collect_sorted_tuples

LEDGER_TABLE = "share_registry_transactions"
MAY_1, MAY_2 = date(2026, 5, 1), date(2026, 5, 2)
NO_FALLBACK_NOTE = "no fallback (unmapped values fail the row)"

PREFERENCE_RULE = Rule.translate(
    "preference", "communication_preference", [("EMAIL", "E"), ("POST", "P")]
)
HOLDER_ID_RULE = Rule.lookup(
    "shareholder_id",
    "holder",
    "shareholder_master",
    "shareholder_name",
    "shareholder_id",
)
MAPPINGS = [
    Mapping.of(
        "holders",
        "stg_shareholders",
        "shareholder_master",
        {PREFERENCE_RULE: "text"},
        "shareholder_id",
    ),
    Mapping.of(
        "held",
        "stg_holdings",
        "holdings",
        {HOLDER_ID_RULE.with_fallback(None): "bigint"},
        key=["shareholder_id"],
    ),
]
# Per table: the populated column names, followed by the rows.
INPUT_TABLES = {
    "ref_codes": (
        "code_id currency_code country_code code_name",
        (1, "AUD", None, "Dollar"),
        (2, None, "AU", "Oz"),
    ),
    "company_master": (
        "company_id company_name isin currency_id shares_outstanding listing_date",
        (1, "One", "X1", 1, Decimal(10), MAY_1),
        (2, "Two", "X2", 9, Decimal(5), None),
    ),
    "shareholder_master": (
        "shareholder_id shareholder_name residency_country_id currency_id communication_preference",
        (1, "Ann", 2, 1, "P"),
        (2, " ANN", None, None, "E"),
    ),
    LEDGER_TABLE: (
        "transaction_id company_id shareholder_id source_transaction_id transaction_type units transaction_date",
        (1, 1, 1, "T1", "BUY", Decimal(5), MAY_2),
        (2, 1, 1, "T1", "BUY", Decimal(5), MAY_2),
        (3, 2, 7, None, "SELL", Decimal(-1), None),
        (4, 2, 7, None, "BUY", Decimal(3), MAY_1),
    ),
    "holdings": (
        "holding_id company_id shareholder_id units as_of_date",
        (1, 1, 1, Decimal(6), MAY_2),
        (2, 1, 1, Decimal(4), MAY_1),
    ),
    "stg_shareholders": (
        "row_no holder_name drp_flag communication_preference",
        (1, "Bo", " Yes", "email"),
        (2, "Cy", "maybe", "fax "),
    ),
    "stg_transactions": (
        "row_no txn_id holder txn_type description landed_at",
        (1, "T1", "ann", "SELL", "", datetime(2026, 5, 2, 9)),
        (5, " T2", "bo", "SELL", " sold ", None),
    ),
    "stg_holdings": ("row_no holder identifier", (1, "Ann", " x1"), (2, "", "X3")),
}
# Expected rows per query. Queries that report on many columns or tables are filtered with a where clause.
EXPECTED_RESULTS = {
    "cast_booleans": [
        (1, "drp_flag", True, "ok"),
        (1, "initial_allocation_flag", None, "blank"),
        (2, "drp_flag", None, "invalid"),
        (2, "initial_allocation_flag", None, "blank"),
    ],
    "cast_text": [(1, "blank", None, 0), (5, "ok", "sold", 2)],
    "code_usage": [(1, "AUD", None, "Dollar", 1, 1), (2, None, "AU", "Oz", 0, 1)],
    "column_coverage": [
        ("held", 1, "shareholder_id", "bigint", "LOOKUP", "identifying key"),
        ("holders", 1, "shareholder_id", "bigint", None, "no validation required"),
        ("holders", 2, "preference", "text", "VALUE_MAP", "compared"),
    ],
    "companies_resolved": [
        (1, "One", None, None, "X1", None, 1, 10, None, MAY_1, "AUD"),
        (2, "Two", None, None, "X2", None, 9, 5, None, None, None),
    ],
    "distinct_values": [
        ("description", 1, " sold ", False),
        ("holder", 1, "ann", False),
        ("holder", 2, "bo", False),
        ("txn_id", 1, " T2", False),
        ("txn_id", 2, "T1", False),
        ("txn_type", 1, "SELL", False),
    ],
    "duplicate_keys": [
        (None, 2, 2, "conflict", 3, 4, 3),
        ("T1", 2, 1, "double_load", 1, 2, 5),
    ],
    "earliest_transactions": [
        (1, 4, None, None, "BUY", 3, MAY_1, None),
        (2, 1, "T1", "Ann", "BUY", 5, MAY_2, None),
        (3, 2, "T1", "Ann", "BUY", 5, MAY_2, None),
        (4, 3, None, None, "SELL", -1, None, None),
    ],
    "filtered_row_positions": [(5, 1, " T2", None)],
    "holdings_resolved": [
        (1, "One", None, "AUD", "Ann", None, 6, MAY_2),
        (2, "One", None, "AUD", "Ann", None, 4, MAY_1),
    ],
    "holdings_vs_outstanding": [
        (1, "One", 10, 2, 10, 0, "PASS"),
        (2, "Two", 5, 0, None, None, "FAIL"),
    ],
    "key_profile where table_name = 'holdings'": [
        ("holdings", "as_of_date", 0, 2, 0, 1, False, 1),
        ("holdings", "company_id", 0, 1, 1, 2, False, 2),
        ("holdings", "identifier", 2, 1, 1, 2, False, 3),
        ("holdings", "shareholder_id", 0, 1, 1, 2, False, 4),
        ("holdings", "units", 0, 2, 0, 1, True, 5),
    ],
    "latest_holdings": [(1, 1, 1, None, 6, MAY_2, 1)],
    "ledger_vs_snapshot": [
        ("company", 1, None, 10, 10, 0, "PASS"),
        ("company", 2, None, 2, 0, 2, "FAIL"),
        ("position", 1, 1, 10, 10, 0, "PASS"),
        ("position", 2, 7, 2, 0, 2, "FAIL"),
        ("total", None, None, 12, 10, 2, "FAIL"),
    ],
    "lookup_ambiguity": [("shareholder_master", "ann", 2, 2, 1, 1)],
    "lookup_fallback": [(1, "hit", 2, "E"), (5, "fallback", -1, "P")],
    "lookup_misses": [
        ("stg_holdings", "identifier", "x3", 1, 2, False),
        ("stg_transactions", "holder", "bo", 1, 5, True),
    ],
    "lookup_typed_results": [
        (1, "2026-05-01", datetime(2026, 5, 1), "10", 10, MAY_2),
        (2, *[None] * 5),
    ],
    "mapping_load_order": [
        ("held", ["holders"], 1, 2, False),
        ("holders", [], 0, 1, False),
    ],
    "mapping_rule_listing": [
        (
            *("held", 1, "shareholder_id", "LOOKUP"),
            *(
                "from holder via shareholder_master.shareholder_name -> shareholder_id",
                "fallback: NULL",
                None,
                None,
            ),
        ),
        (
            "holders",
            1,
            "preference",
            "VALUE_MAP",
            "from communication_preference via value map",
            NO_FALLBACK_NOTE,
            "EMAIL",
            "E",
        ),
        (
            "holders",
            1,
            "preference",
            "VALUE_MAP",
            "from communication_preference via value map",
            NO_FALLBACK_NOTE,
            "POST",
            "P",
        ),
    ],
    "shareholders_resolved": [
        (1, "Ann", None, "AU", "AUD", None, None, "P", None),
        (2, " ANN", None, None, None, None, None, "E", None),
    ],
    "stream_reconcile_keys": [
        (None, 0, 2, "orphan"),
        ("T1", 1, 2, "duplicate"),
        ("T2", 1, 0, "missing"),
    ],
    "table_row_counts where table_name IN ('stg_holdings', 'ref_codes')": [
        (
            *("stg_holdings", 2),
            [
                "row_no bigint",
                *(
                    f"{name} string"
                    for name in "holder_id holder identifier units as_of_date".split()
                ),
            ],
        )
    ],
    "totals_by_type": [("BUY", 3, 13), ("SELL", 1, -1)],
    "unresolved_keys": [
        ("company_master", "currency_id", 2, 0, 1, 1),
        ("holdings", "company_id", 2, 0, 0, 0),
        ("holdings", "shareholder_id", 2, 0, 0, 0),
        (LEDGER_TABLE, "company_id", 4, 0, 0, 0),
        (LEDGER_TABLE, "shareholder_id", 4, 0, 2, 1),
        ("shareholder_master", "company_id", 2, 2, 0, 0),
        ("shareholder_master", "currency_id", 2, 1, 0, 0),
        ("shareholder_master", "residency_country_id", 2, 1, 0, 0),
    ],
    "value_frequency where column_name IN ('currency', 'drp_flag')": [
        ("currency", None, 2, 1),
        ("drp_flag", " Yes", 1, 1),
        ("drp_flag", "maybe", 1, 2),
    ],
    "value_map_fallback": [
        (1, "mapped", "E", "E", None),
        (2, "unmapped", None, "P", "fax "),
    ],
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    tables = {
        name: [dict(zip(columns.split(), row)) for row in rows]
        for name, (columns, *rows) in INPUT_TABLES.items()
    }
    tables["mapping_registry"] = [mapping.to_record() for mapping in MAPPINGS]
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def test_every_query_with_reference_sql_has_an_example():
    assert [case.split()[0] for case in EXPECTED_RESULTS] == list_sql_queries()


@pytest.mark.parametrize("case", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, case):
    name, _, condition = case.partition(" where ")
    assert (
        collect_sorted_tuples(
            all_queries()[name](spark, folder).filter(condition or "true")
        )
        == EXPECTED_RESULTS[case]
    )
