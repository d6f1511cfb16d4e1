"""The five mappings that migrate a share register, in load order.

They are a starting point and a worked example of all six rule types. ``mapflow setup --share-register``
copies them to a warehouse's registry, and jobs only ever read them from there.
"""

from __future__ import annotations

from mapflow.plans.mapping import Check, Figure, Mapping, Rule

LEDGER = "share_registry_transactions"

# Map source extract codes to the single-letter codes stored in production.
COMPANY_STATUSES = {"Active": "A", "Inactive": "I"}
HOLDER_TYPES = {"FUND": "F", "INDIVIDUAL": "I", "JOINT": "J", "SMSF": "S", "TRUST": "T"}
HOLDER_STATUSES = {
    "ACTIVE": "A",
    "CLOSED": "C",
    "DECEASED": "D",
    "DORMANT": "O",
    "SUSPENDED": "S",
}
PREFERENCES = {"EMAIL": "E", "POST": "P"}
HOLDER_CATEGORIES = {"FOUNDATION": "F", "INSTITUTIONAL": "I", "RETAIL": "R"}

_ISSUER = Rule.lookup(
    "company_id", "identifier", "company_master", "isin", "company_id"
)
_HOLDER = Rule.lookup(
    "shareholder_id",
    "holder",
    "shareholder_master",
    "shareholder_name",
    "shareholder_id",
)
_CURRENCY = Rule.lookup(
    "currency_id", "currency", "ref_codes", "currency_code", "code_id"
)
_UNITS_HELD = Figure("SUM", "holdings", "units")

COMPANIES = Mapping.of(
    "company_to_prod",
    "stg_companies",
    "company_master",
    {
        Rule.direct("company_name"): "text",
        Rule.direct("ticker"): "varchar(20)",
        Rule.direct("exchange_code", "exchange"): "varchar(20)",
        Rule.direct("isin"): "varchar(20)",
        Rule.null("sedol"): "varchar(20)",
        _CURRENCY: "bigint",
        Rule.direct("shares_outstanding"): "numeric(20,0)",
        Rule.translate(
            "company_status", "status", COMPANY_STATUSES.items()
        ): "varchar(1)",
        Rule.direct("listing_date"): "date",
    },
    identity="company_id",
    key=("isin",),
)

SHAREHOLDERS = Mapping.of(
    "shareholders_to_prod",
    "stg_shareholders",
    "shareholder_master",
    {
        # The shareholder extract has no issuer column, so assign the register to the first company loaded.
        Rule.constant("company_id", "1"): "bigint",
        Rule.direct("shareholder_name", "holder_name"): "text",
        Rule.translate(
            "shareholder_type", "holder_type", HOLDER_TYPES.items()
        ): "varchar(1)",
        Rule.lookup(
            "residency_country_id",
            "residency_country",
            "ref_codes",
            "country_code",
            "code_id",
        ): "bigint",
        _CURRENCY: "bigint",
        Rule.translate(
            "shareholder_status", "holder_status", HOLDER_STATUSES.items()
        ): "varchar(1)",
        Rule.direct("holder_reference_type"): "varchar(10)",
        Rule.direct("holder_reference_number"): "varchar(50)",
        Rule.translate(
            "communication_preference", "communication_preference", PREFERENCES.items()
        ): "varchar(1)",
        Rule.translate(
            "holder_category", "holder_category", HOLDER_CATEGORIES.items()
        ): "varchar(1)",
    },
    identity="shareholder_id",
    key=("holder_reference_number",),
)

CORPORATE_ACTIONS = Mapping.of(
    "corporate_actions_to_prod",
    "stg_corporate_actions",
    "corporate_actions",
    {
        _ISSUER: "bigint",
        Rule.expression("action_code", "CA_{action_id}"): "varchar(20)",
        Rule.direct("action_type"): "varchar(20)",
        Rule.direct("ex_date"): "date",
        Rule.direct("record_date"): "date",
        Rule.direct("payment_date"): "date",
        Rule.direct("effective_date"): "date",
        Rule.direct("drp_price"): "numeric(18,4)",
        Rule.direct("amount_per_unit"): "numeric(18,4)",
        Rule.direct("split_ratio", "stock_split_ratio"): "numeric(18,4)",
    },
    identity="corporate_action_id",
    key=("action_code",),
)

TRANSACTIONS = Mapping.of(
    "transactions_to_prod",
    "stg_transactions",
    LEDGER,
    {
        _ISSUER: "bigint",
        _HOLDER: "bigint",
        Rule.direct("source_transaction_id", "txn_id"): "varchar(20)",
        Rule.direct("transaction_type", "txn_type"): "varchar(10)",
        Rule.direct("units"): "numeric(20,4)",
        Rule.direct("transaction_date", "txn_date"): "date",
        Rule.direct("transaction_description", "description"): "varchar(100)",
    },
    identity="transaction_id",
    key=("source_transaction_id",),
    checks=(Check("ledger vs snapshot", Figure("SUM", LEDGER, "units"), _UNITS_HELD),),
)

HOLDINGS = Mapping.of(
    "holdings_to_prod",
    "stg_holdings",
    "holdings",
    {
        _ISSUER: "bigint",
        _HOLDER: "bigint",
        Rule.direct("identifier"): "varchar(20)",
        Rule.direct("units"): "numeric(20,4)",
        Rule.direct("as_of_date"): "date",
    },
    identity="holding_id",
    key=("company_id", "shareholder_id"),
    checks=(
        Check(
            "snapshot vs issued",
            _UNITS_HELD,
            Figure("SUM", "company_master", "shares_outstanding"),
        ),
    ),
)

MAPPINGS = (COMPANIES, SHAREHOLDERS, CORPORATE_ACTIONS, TRANSACTIONS, HOLDINGS)
