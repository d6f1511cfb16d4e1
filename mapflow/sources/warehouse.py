"""Directory layout and name resolution for a migration's tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from enum import StrEnum
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mapflow.plans.mapping import ROW_NO
from mapflow.sources.scratch import scratch_path
from mapflow.sources.storage import get_file_system, without_globs
from mapflow.sources.tables import Snapshot, Table

_PARQUET_SUFFIX = ".parquet"


class Area(StrEnum):
    STAGING = "staging"
    PRODUCTION = "production"
    REFERENCE = "reference"
    REGISTRY = "registry"
    LOGS = "logs"
    QUARANTINE = "quarantine"
    EVIDENCE = "evidence"


# The search path for an unqualified name depends on its role. Sources use STAGING_AREAS. Targets and lookup tables use
# LOADED_AREAS, so ingested tables cannot shadow them. A qualified name like ``staging.holdings`` specifies its area.
STAGING_AREAS = (Area.STAGING,)
LOADED_AREAS = (Area.PRODUCTION, Area.REFERENCE)
DATA_AREAS = (*LOADED_AREAS, *STAGING_AREAS)


def split_name(
    name: str, areas: Sequence[Area] = DATA_AREAS
) -> tuple[Sequence[Area], str]:
    """Return the areas to search and the unqualified table name."""
    area, dot, table_name = name.partition(".")
    return ((Area(area),), table_name) if dot and area in DATA_AREAS else (areas, name)


class Warehouse:
    """A catalog of tables, organized by area and name under one root directory.

    Plain ``<name>.parquet`` files or directories directly under the root are also tables. They are read
    in place, never modified, and serve as the base for the first version published under that name.
    Those with a ``row_no`` column are staging tables; the rest are production or reference tables.
    A :meth:`branch` inherits its parent's tables in the same way, so no data is copied in either case.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parent: Warehouse | None = None,
        without: Iterable[str] = (),
    ):
        self.spark = spark
        self.fs = get_file_system(spark, str(root))
        self.root = self.fs.absolute(str(root))
        self._parent = parent
        self._without = frozenset(without)

    def branch(self, *name: str, without: Iterable[str] = ()) -> Warehouse:
        """Return a nested warehouse with isolated writes that inherits all tables but the targets in ``without``."""
        return Warehouse(self.spark, self.path("branches", *name), self, without)

    def sandbox(self, without: Iterable[str] = ()) -> Warehouse:
        """Return a branch in scratch space, for dry runs that must not modify this warehouse."""
        return Warehouse(self.spark, scratch_path(self.spark), self, without)

    def path(self, *names: str) -> str:
        """Build a path under the root, escaping each name to prevent path traversal."""
        return "/".join([self.root, *map(_escape_name, names)])

    def table(self, area: Area, *name: str) -> Table:
        inherits = area in DATA_AREAS or area is Area.REGISTRY
        get_inherited_snapshot = (
            partial(self._inherited, area, *name) if inherits else None
        )
        return Table(
            self.spark, self.fs, self.path(area, *name), get_inherited_snapshot
        )

    def locate(self, name: str, areas: Sequence[Area] = DATA_AREAS) -> Table:
        """Resolve a table name within ``areas``, defaulting to the first area if the table doesn't exist yet."""
        areas, name = split_name(name, areas)
        candidates = [self.table(area, name) for area in areas]
        # Production and reference both inherit plain Parquet tables, so prefer the area with a published version.
        if area := self._published_area(
            name, [area for area in areas if area in LOADED_AREAS]
        ):
            return self.table(area, name)
        return next(filter(Table.exists, candidates), candidates[0])

    def find(
        self, name: str | None, areas: Sequence[Area] = DATA_AREAS
    ) -> DataFrame | None:
        """Read a staging, production or reference table, or return ``None`` if it does not exist."""
        snapshot = self.locate(name, areas).snapshot() if name else None
        return snapshot.read(self.spark) if snapshot else None

    def read(self, name: str, areas: Sequence[Area] = DATA_AREAS) -> DataFrame:
        df = self.find(name, areas)
        if df is None:
            raise FileNotFoundError(f"there is no table {name!r} in {self.root}")
        return df

    def table_names(self) -> list[str]:
        """List the names that :meth:`find` can resolve. A staging table is qualified with its area on a name clash."""
        names = []
        for name in sorted(self._entries()):
            is_loaded, is_staged = (
                self.locate(name, areas).exists()
                for areas in (LOADED_AREAS, STAGING_AREAS)
            )
            names += [name, f"{Area.STAGING}.{name}"][: is_loaded + is_staged]
        return names

    def _entries(self) -> set[str]:
        parquet_entries = (
            entry
            for entry in self.fs.names_in(self.root)
            if entry.endswith(_PARQUET_SUFFIX)
        )
        entries = {entry.removesuffix(_PARQUET_SUFFIX) for entry in parquet_entries}
        entries.update(
            entry for area in DATA_AREAS for entry in self.fs.names_in(self.path(area))
        )
        return {
            *map(_unescape_name, entries),
            *(self._parent._entries() if self._parent else ()),
        }

    def _published_area(self, name: str, areas: Sequence[Area]) -> Area | None:
        for area in areas:
            if self.table(area, name).version():
                return area
        return self._parent._published_area(name, areas) if self._parent else None

    def _inherited(self, area: Area, name: str) -> Snapshot | None:
        if name in self._without and area is not Area.STAGING:
            return None
        if self._parent:
            snapshot = self._parent.table(area, name).snapshot()
            return snapshot and Snapshot(snapshot.schema, snapshot.parts)
        path = self.path(name) + _PARQUET_SUFFIX
        if not self.fs.exists(path):
            return None
        schema = _infer_parquet_schema(self.spark, path, self.fs.stamp(path))
        return (
            Snapshot(schema, (path,))
            if (ROW_NO in schema.names) == (area is Area.STAGING)
            else None
        )


@lru_cache(maxsize=1024)
def _infer_parquet_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Infer a Parquet schema, cached by ``path`` and ``stamp`` because inference runs a Spark job."""
    return spark.read.parquet(without_globs(path)).schema


def _escape_name(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", name)


def _unescape_name(entry: str) -> str:
    return re.sub(r"~([0-9a-f]+)~", lambda match: chr(int(match[1], 16)), entry)
