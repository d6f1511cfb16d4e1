"""Expected results for the queries in ``mapflow.queries.matching``."""

from collections import Counter

from tests.model import cells
from tests.model.cells import fold
from tests.model.migration import group_by, sort_by_id
from tests.model.register import TEXT_COLUMNS


def lookup_candidates(tables):
    def count_keys_by_column(*table_names):
        string_cells = (
            (table_name, column, cell)
            for table_name in table_names
            for row in tables[table_name]
            for column, cell in row.items()
            if isinstance(cell, str)
        )
        by_column = group_by(string_cells, lambda entry: entry[:2])
        return {
            column: Counter(fold(entry[2]) for entry in group if fold(entry[2]))
            for column, group in by_column.items()
        }

    lookups = count_keys_by_column("company_master", "shareholder_master", "ref_codes")
    for source_column, source_counts in count_keys_by_column(*TEXT_COLUMNS).items():
        for lookup_column, lookup_counts in lookups.items():
            resolved, ambiguous = (
                sum(
                    n
                    for key, n in source_counts.items()
                    if lookup_counts[key] > threshold
                )
                for threshold in (0, 1)
            )
            if 2 * resolved >= source_counts.total() > 0:
                name_fields = zip(
                    ("table_name", "column_name", "lookup_table", "match_column"),
                    source_column + lookup_column,
                )
                yield dict(
                    name_fields,
                    resolved_rows=resolved,
                    ambiguous_rows=ambiguous,
                    filled_rows=source_counts.total(),
                )


def lookup_miss_suggestions(tables):
    master = {
        fold(row["shareholder_name"]): row
        for row in sort_by_id(tables["shareholder_master"])
        if fold(row["shareholder_name"])
    }
    for key, row_count in Counter(
        fold(row["holder"]) for row in tables["stg_transactions"]
    ).items():
        if key and key not in master:
            candidates = (
                name
                for name in master
                if abs(len(name) - len(key)) <= 2 and len(set(name) ^ set(key)) <= 4
            )
            scored = (
                (cells.edit_distance(key, name), -master[name]["shareholder_id"], name)
                for name in candidates
            )
            distance, _, name = min(scored, default=(3, None, None))
            suggestion = (
                (
                    master[name]["shareholder_id"],
                    master[name]["shareholder_name"],
                    distance,
                )
                if distance <= 2
                else [None] * 3
            )
            yield dict(
                zip(("shareholder_id", "suggested_name", "edit_distance"), suggestion),
                lookup_key=key,
                row_count=row_count,
            )


def holder_identity_clusters(tables):
    def get_match_keys(row):
        return [
            (name, fold(row[name]))
            for name in ("holder_id", "holder_name", "holder_reference_number")
            if fold(row[name])
        ]

    rows = sort_by_id(tables["stg_shareholders"])
    visited = set()
    key_index = group_by(
        ((key, row) for row in rows for key in get_match_keys(row)),
        lambda pair: pair[0],
    )
    for root in (row for row in rows if row["row_no"] not in visited):
        members = [root]
        visited.add(root["row_no"])
        for member in members:
            for _, neighbor in (
                pair
                for key in get_match_keys(member)
                for pair in key_index.pop(key, [])
            ):
                if neighbor["row_no"] not in visited:
                    visited.add(neighbor["row_no"])
                    members.append(neighbor)
        distinct_names = {fold(row["holder_name"]) for row in members} - {None}
        yield from (
            {
                **row,
                "cluster_id": root["row_no"],
                "cluster_rows": len(members),
                "cluster_names": len(distinct_names),
            }
            for row in members
        )
