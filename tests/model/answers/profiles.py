"""Expected results for the queries in ``mapflow.queries.profiles``."""

from collections import Counter
from itertools import combinations

from tests.model import cells
from tests.model.cells import trim
from tests.model.migration import get_mapping
from tests.model.register import LEDGER_TABLE, TEXT_COLUMNS


def column_profile(tables):
    parsers = {
        "number": cells.number,
        "whole": cells.whole,
        "boolean": cells.boolean,
        "date": cells.day,
        "timestamp": cells.moment,
    }
    for table, columns in TEXT_COLUMNS.items():
        for column in columns:
            value_counts = Counter(trim(row[column]) for row in tables[table])
            yield {
                "table_name": table,
                "column_name": column,
                "row_count": len(tables[table]),
                "blank_rows": value_counts.pop(None, 0),
                "distinct_values": len(value_counts),
                "min_value": min(value_counts, default=None),
                "max_value": max(value_counts, default=None),
                "max_length": max(map(len, value_counts), default=None),
                **{
                    f"{type_name}_rows": sum(
                        n
                        for value, n in value_counts.items()
                        if parse(value) is not None
                    )
                    for type_name, parse in parsers.items()
                },
            }


def minimal_key_discovery(tables):
    columns = [
        column["column_name"]
        for column in get_mapping(tables, "transactions_to_prod")["target_columns"][1:]
    ]
    column_sets = [
        key
        for size in range(1, len(columns) + 1)
        for key in combinations(columns, size)
    ]
    cardinality = {
        key: len({tuple(row[name] for name in key) for row in tables[LEDGER_TABLE]})
        for key in column_sets
    }
    candidates = [
        key
        for key in column_sets
        if 100 * cardinality[key] >= 98 * cardinality[column_sets[-1]]
    ]
    for key in candidates:
        if not any(set(other) < set(key) for other in candidates):
            counts = {
                "distinct_keys": cardinality[key],
                "distinct_rows": cardinality[column_sets[-1]],
            }
            yield {
                "key_columns": " + ".join(key),
                "key_size": len(key),
                "has_measure": "units" in key,
                **counts,
            }
