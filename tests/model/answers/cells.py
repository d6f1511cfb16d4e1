"""Expected results for the queries in ``mapflow.queries.cells``."""

from tests.model import cells
from tests.model.cells import trim


def _classify_cast(cell, value, valid_outcome="ok"):
    return "blank" if not trim(cell) else "invalid" if value is None else valid_outcome


def cast_numbers(tables):
    for row in tables["stg_transactions"]:
        value = cells.number(row["units"])
        int_value = cells.whole(row["units"])
        yield {
            **row,
            "outcome": _classify_cast(
                row["units"], value, "fraction" if int_value is None else "whole"
            ),
            "as_integer": (
                int_value
                if int_value is not None and -(2**31) <= int_value < 2**31
                else None
            ),
            "as_numeric": cells.ledger_units(row["units"]),
            "as_double": None if value is None else float(value),
        }


def cast_dates(tables):
    for row in tables["stg_transactions"]:
        candidates, parsed_date = cells.parse_with_formats(
            row["txn_date"], cells.DATE_FORMATS
        ), cells.day(row["txn_date"])
        yield {
            **row,
            "outcome": _classify_cast(row["txn_date"], parsed_date),
            "parsed_date": parsed_date,
            "format_no": next(
                (
                    format_no
                    for format_no, candidate in enumerate(candidates, 1)
                    if candidate
                ),
                None,
            ),
            "is_ambiguous": all(candidates[1:3]) and candidates[1] != candidates[2],
        }


def cast_timestamps(tables):
    for row in tables["stg_transactions"]:
        timestamp = cells.moment(row["txn_date"])
        yield {
            **row,
            "outcome": _classify_cast(row["txn_date"], timestamp),
            "parsed_at": timestamp,
        }


def expression_template(tables):
    for row in tables["stg_transactions"]:
        raw = {name: value or "" for name, value in row.items()}
        cents = cells.ledger_units(raw["units"] + "e2")
        templates = {
            "trade_ref": "{txn_type}:{txn_id}/{identifier} {{as sent}}",
            "memo": "{description} {txn_type}",
        }
        yield {
            **row,
            **{
                name: trim(template.format(**raw))
                for name, template in templates.items()
            },
            "unit_cents": cents,
            "cents_failed": cents is None,
        }
