"""A minimal synthetic customers and orders migration for tests, independent of the share register domain."""

from mapflow.plans.mapping import Mapping, Rule, TargetColumn
from tests.support import overwrite_table

ORDER_SCHEMA = "row_no bigint, code string, customer string, amount string"

CUSTOMERS = Mapping(
    "customers",
    "stg_customers",
    "customers",
    (
        TargetColumn("customer_id", "bigint", is_identity=True),
        TargetColumn("name", "varchar(10)"),
    ),
    (Rule.direct("name"),),
    key=("name",),
)
ORDERS = Mapping(
    "orders",
    "stg_orders",
    "orders",
    (
        TargetColumn("order_id", "bigint", is_identity=True),
        TargetColumn("code", "text"),
        TargetColumn("customer_id", "bigint"),
        TargetColumn("amount", "numeric(9,2)"),
    ),
    (
        Rule.direct("code"),
        Rule.lookup("customer_id", "customer", "customers", "name", "customer_id"),
        Rule.direct("amount"),
    ),
    key=("code",),
)


def stage_orders(warehouse, *orders):
    overwrite_table(
        warehouse,
        "stg_orders",
        ORDER_SCHEMA,
        ((10 * i, *order) for i, order in enumerate(orders, 1)),
    )
