"""Parse the declared SQL types of target columns and map them to Spark types."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

NUMBER_TYPE = "decimal(38,18)"


class TypeKind(Enum):
    TEXT = "text"
    INTEGER = "integer"
    DECIMAL = "decimal"
    FLOAT = "float"
    BOOLEAN = "boolean"
    DATE = "date"
    TIMESTAMP = "timestamp"


_PLAIN_TYPES = {
    "tinyint": (TypeKind.INTEGER, "tinyint"),
    "smallint": (TypeKind.INTEGER, "smallint"),
    "int": (TypeKind.INTEGER, "int"),
    "integer": (TypeKind.INTEGER, "int"),
    "bigint": (TypeKind.INTEGER, "bigint"),
    "serial": (TypeKind.INTEGER, "int"),
    "bigserial": (TypeKind.INTEGER, "bigint"),
    "numeric": (TypeKind.DECIMAL, NUMBER_TYPE),
    "decimal": (TypeKind.DECIMAL, NUMBER_TYPE),
    "real": (TypeKind.FLOAT, "float"),
    "double": (TypeKind.FLOAT, "double"),
    "double precision": (TypeKind.FLOAT, "double"),
    "boolean": (TypeKind.BOOLEAN, "boolean"),
    "date": (TypeKind.DATE, "date"),
}
_SIZED_NUMBER = re.compile(r"(?:numeric|decimal) ?\( ?(\d+) ?(?:, ?(\d+) ?)?\)")
_SIZED_TEXT = re.compile(r"(?:varchar|char|character|character varying) ?\( ?(\d+) ?\)")


@dataclass(frozen=True)
class SqlType:
    """A declared SQL type: its cast category, Spark storage type and maximum string length."""

    kind: TypeKind
    stored: str
    max_length: int | None = None

    @classmethod
    def parse(cls, declaration: str | None) -> SqlType:
        """Read a declaration such as ``numeric(20,4)``. Any type that is not known holds text."""
        name = " ".join((declaration or "").lower().split())
        if name in _PLAIN_TYPES:
            return cls(*_PLAIN_TYPES[name])
        if name.startswith("timestamp"):
            return cls(TypeKind.TIMESTAMP, "timestamp_ntz")
        if match := _SIZED_NUMBER.fullmatch(name):
            # Capping at Spark's maximum precision is safe because no cast produces more than 38 digits.
            fits = int(match[1]) <= 38
            scale = int(match[2] or 0)
            return cls(
                TypeKind.DECIMAL,
                (
                    f"decimal({match[1]},{scale})"
                    if fits
                    else f"decimal(38,{min(scale, 18)})"
                ),
            )
        if match := _SIZED_TEXT.fullmatch(name):
            return cls(TypeKind.TEXT, "string", int(match[1]))
        return cls(TypeKind.TEXT, "string")

    @property
    def is_numeric(self) -> bool:
        return self.kind in (TypeKind.INTEGER, TypeKind.DECIMAL, TypeKind.FLOAT)
