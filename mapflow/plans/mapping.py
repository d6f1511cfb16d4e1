"""Mapping definitions: one rule per target column, the target schema and validation settings.

The classes are immutable and mirror the registry's records field by field.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from decimal import Decimal
from enum import StrEnum
from typing import Any

from mapflow.functions.columns import quote_identifier
from mapflow.functions.text import trim_setting
from mapflow.functions.types import SqlType

ROW_NO = "row_no"
TEMPLATE_TOKEN = re.compile(r"\{([A-Za-z0-9_]+)\}")

Pair = tuple[str, str | None]


class RuleType(StrEnum):
    DIRECT = "DIRECT"
    CONSTANT = "CONSTANT"
    VALUE_MAP = "VALUE_MAP"
    LOOKUP = "LOOKUP"
    EXPRESSION = "EXPRESSION"
    NULL = "NULL"


@dataclass(frozen=True)
class TargetColumn:
    """A target column definition. Identity column values are generated at load time."""

    column_name: str
    sql_type: str = "text"
    is_identity: bool = False
    is_required: bool = False
    is_unique: bool = False

    @property
    def type(self) -> SqlType:
        return SqlType.parse(self.sql_type)


@dataclass(frozen=True)
class Rule:
    """A transformation that populates one target column. The result is always cast to the column's type."""

    target_column: str
    rule_type: str
    source_column: str | None = None
    constant_value: str | None = None
    expression_template: str | None = None
    lookup_table: str | None = None
    lookup_match_column: str | None = None
    lookup_return_column: str | None = None
    unmapped_default: str | None = None
    allow_unmapped: bool = False
    value_map: tuple[Pair, ...] = ()

    @classmethod
    def direct(cls, target: str, source: str | None = None) -> Rule:
        """Copy a source column, by default the one of the same name."""
        return cls(target, RuleType.DIRECT, source or target)

    @classmethod
    def constant(cls, target: str, value: str) -> Rule:
        return cls(target, RuleType.CONSTANT, constant_value=value)

    @classmethod
    def null(cls, target: str) -> Rule:
        """Explicitly set a column to null."""
        return cls(target, RuleType.NULL)

    @classmethod
    def expression(cls, target: str, template: str) -> Rule:
        """Replace each ``{name}`` placeholder in a template with the raw value of that source column."""
        return cls(target, RuleType.EXPRESSION, expression_template=template)

    @classmethod
    def translate(cls, target: str, source: str, pairs: Iterable[Pair]) -> Rule:
        """Map codes to target values, ignoring case and surrounding whitespace. An unmapped code fails the row."""
        return cls(target, RuleType.VALUE_MAP, source, value_map=tuple(pairs))

    @classmethod
    def lookup(
        cls, target: str, source: str, table: str, match_column: str, return_column: str
    ) -> Rule:
        """Look up a value in another table, ignoring case and surrounding whitespace. A miss fails the row."""
        lookup_fields = {
            "lookup_table": table,
            "lookup_match_column": match_column,
            "lookup_return_column": return_column,
        }
        return cls(target, RuleType.LOOKUP, source, **lookup_fields)

    def with_fallback(self, default: str | None) -> Rule:
        """Return a copy of this value map or lookup that uses ``default`` for unmatched values instead of failing."""
        return replace(self, allow_unmapped=True, unmapped_default=default)

    def with_pairs(
        self, pairs: Iterable[Pair] = (), remove: Iterable[str] = ()
    ) -> Rule:
        """Return a copy with value map entries upserted or removed, keeping the last entry per source value."""
        removed = set(remove)
        merged: dict[str, str | None] = {}
        for source, target in (*self.value_map, *pairs):
            merged.pop(source, None)
            merged[source] = target
        return replace(
            self,
            value_map=tuple(pair for pair in merged.items() if pair[0] not in removed),
        )

    @property
    def matches_cells(self) -> bool:
        """Whether the rule is a value map or lookup, and so may leave a source value unmatched."""
        return self.rule_type in (RuleType.VALUE_MAP, RuleType.LOOKUP)

    @property
    def reads_source_column(self) -> bool:
        return self.matches_cells or self.rule_type == RuleType.DIRECT

    @property
    def tokens(self) -> list[str]:
        return TEMPLATE_TOKEN.findall(self.expression_template or "")

    @property
    def needed_columns(self) -> list[str]:
        """The source columns required by the rule."""
        if self.rule_type == RuleType.EXPRESSION:
            return self.tokens
        return (
            [self.source_column]
            if self.reads_source_column and self.source_column
            else []
        )

    @property
    def codes(self) -> dict[str, str | None]:
        """The value map keyed by trimmed, upper-cased code. Duplicate keys keep the last value."""
        trimmed = ((trim_setting(source), target) for source, target in self.value_map)
        return {source.upper(): target for source, target in trimmed if source}

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Rule:
        pairs = tuple(
            (pair["source_value"], pair.get("target_value"))
            for pair in _items(record, "value_map")
        )
        return cls(
            **{
                **record,
                "allow_unmapped": bool(record.get("allow_unmapped")),
                "value_map": pairs,
            }
        )

    def to_record(self) -> dict[str, Any]:
        pairs = [
            {"source_value": source, "target_value": target}
            for source, target in self.value_map
        ]
        return {**asdict(self), "value_map": pairs}


@dataclass(frozen=True)
class Figure:
    """A table-level metric: COUNT, SUM, AVG, MIN, MAX, or the VALUE of a single-row table."""

    function: str
    table: str
    column: str | None = None

    @property
    def label(self) -> str:
        if self.function == "COUNT":
            return f"COUNT(*) of {self.table}"
        column = f"{self.table}.{self.column}"
        return column if self.function == "VALUE" else f"{self.function}({column})"


@dataclass(frozen=True)
class Check:
    """An aggregate check that requires two metrics to match within a tolerance."""

    label: str
    left: Figure
    right: Figure
    tolerance: Decimal = Decimal(0)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Check:
        left, right = (
            Figure(
                record[f"{side}_function"],
                record[f"{side}_table"],
                record.get(f"{side}_column"),
            )
            for side in ("left", "right")
        )
        return cls(
            record["check_label"],
            left,
            right,
            Decimal(str(record.get("tolerance") or 0)),
        )

    def to_record(self) -> dict[str, Any]:
        sides = {"left": asdict(self.left), "right": asdict(self.right)}
        metric_fields = {
            f"{side}_{field}": value
            for side, fields in sides.items()
            for field, value in fields.items()
        }
        return {"check_label": self.label, **metric_fields, "tolerance": self.tolerance}


@dataclass(frozen=True)
class Mapping:
    """A mapping from a staging table to a target table, with the ``key`` and ``checks`` that validate the result."""

    name: str
    source_table: str
    target_table: str
    columns: tuple[TargetColumn, ...] = ()
    rules: tuple[Rule, ...] = ()
    row_filter: str | None = None
    key: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()

    @classmethod
    def of(
        cls,
        name: str,
        source: str,
        target: str,
        rules: dict[Rule, str],
        identity: str | None = None,
        **kwargs: Any,
    ) -> Mapping:
        """Build a mapping with an optional ``identity`` column and one column of the given SQL type per rule."""
        columns = (
            [TargetColumn(identity, "bigint", is_identity=True)] if identity else []
        )
        columns += [
            TargetColumn(rule.target_column, sql_type)
            for rule, sql_type in rules.items()
        ]
        return cls(name, source, target, tuple(columns), tuple(rules), **kwargs)

    def __post_init__(self) -> None:
        # Convert lists to tuples so the mapping stays hashable.
        for name in ("columns", "rules", "key", "checks"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def column(self, name: str) -> TargetColumn | None:
        return next(
            (column for column in self.columns if column.column_name == name), None
        )

    def rule(self, target_column: str) -> Rule | None:
        return next(
            (rule for rule in self.rules if rule.target_column == target_column), None
        )

    def revised(
        self, transform: Callable[[Rule], Rule], *target_columns: str
    ) -> Mapping:
        """Return a copy with ``transform`` applied to the rules for the given columns."""
        rules = (
            transform(rule) if rule.target_column in target_columns else rule
            for rule in self.rules
        )
        return replace(self, rules=tuple(rules))

    def redefined(self, *names: str, **changes: Any) -> Mapping:
        """Return a copy with ``changes`` applied to the named target column definitions."""
        columns = (
            replace(column, **changes) if column.column_name in names else column
            for column in self.columns
        )
        return replace(self, columns=tuple(columns))

    @property
    def identity(self) -> str | None:
        """The name of the identity column, if any. Its values are generated at load time."""
        return next(
            (column.column_name for column in self.columns if column.is_identity), None
        )

    @property
    def value_columns(self) -> list[TargetColumn]:
        """The target columns other than the identity."""
        return [
            column for column in self.columns if column.column_name != self.identity
        ]

    @property
    def mapped_columns(self) -> list[str]:
        """The columns populated by rules, in rule order. Excludes the identity, which is always generated."""
        return [
            rule.target_column
            for rule in self.rules
            if rule.target_column != self.identity
        ]

    @property
    def measures(self) -> list[str]:
        """The numeric columns copied directly from the source, suitable for totals but not as keys."""
        numeric_columns = {
            column.column_name
            for column in self.value_columns
            if column.type.is_numeric
        }
        direct_columns = (
            rule.target_column
            for rule in self.rules
            if rule.rule_type == RuleType.DIRECT
        )
        return [name for name in direct_columns if name in numeric_columns]

    @property
    def value_maps(self) -> list[Rule]:
        return [rule for rule in self.rules if rule.rule_type == RuleType.VALUE_MAP]

    @property
    def lookups(self) -> list[Rule]:
        return [rule for rule in self.rules if rule.rule_type == RuleType.LOOKUP]

    @property
    def lookup_tables(self) -> set[str]:
        return {rule.lookup_table for rule in self.lookups if rule.lookup_table}

    @property
    def needed_columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for rule in self.rules for name in rule.needed_columns)
        )

    @property
    def target_schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(column.column_name)} {column.type.stored}"
            for column in self.columns
        )

    def discarded(self, source_columns: Iterable[str]) -> list[str]:
        """Return the sorted source columns that no rule or template references."""
        referenced_columns = {
            name for rule in self.rules for name in (rule.source_column, *rule.tokens)
        }
        return sorted(set(source_columns) - referenced_columns)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Mapping:
        """Deserialize a registry record, or a JSON definition with the same structure that omits defaults."""
        return cls(
            name=record["mapping_name"],
            source_table=record["source_table"],
            target_table=record["target_table"],
            columns=tuple(
                TargetColumn(**column) for column in _items(record, "target_columns")
            ),
            rules=tuple(map(Rule.from_record, _items(record, "column_rules"))),
            row_filter=record.get("row_filter"),
            key=tuple(_items(record, "validation_key")),
            checks=tuple(map(Check.from_record, _items(record, "aggregate_checks"))),
        )

    def to_record(self) -> dict[str, Any]:
        return {
            "mapping_name": self.name,
            "source_table": self.source_table,
            "target_table": self.target_table,
            "row_filter": self.row_filter,
            "target_columns": [asdict(column) for column in self.columns],
            "column_rules": [rule.to_record() for rule in self.rules],
            "validation_key": list(self.key),
            "aggregate_checks": [check.to_record() for check in self.checks],
        }


def _items(record: dict[str, Any], name: str) -> list:
    return [item for item in record.get(name) or () if item is not None]
