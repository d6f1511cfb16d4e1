"""Generate a draft mapping for its author to complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from mapflow.frames import get_string_columns
from mapflow.plans.mapping import Mapping, Rule, TargetColumn
from mapflow.plans.registry import Registry
from mapflow.sources.warehouse import LOADED_AREAS, STAGING_AREAS, Warehouse

UNDECIDED = "UNDECIDED"

_SQL_NAMES = {"string": "text", "float": "real", "timestamp_ntz": "timestamp"}


def draft_mapping(
    warehouse: Warehouse, source_table: str, target_table: str
) -> Mapping:
    """Draft a rule for each non-identity target column defined in the registry or the existing table.

    Columns with a source column of the same name get a direct rule. The rest get the rule type
    UNDECIDED, which fails preflight checks so that no column is left empty by accident.
    """
    registered_columns = (
        mapping.columns
        for mapping in Registry(warehouse).mappings(target_table=target_table)
    )
    columns = next(filter(None, registered_columns), None) or _live_columns(
        warehouse.read(target_table, LOADED_AREAS)
    )
    source_columns = get_string_columns(warehouse.read(source_table, STAGING_AREAS))
    names = (column.column_name for column in columns if not column.is_identity)
    rules = tuple(
        Rule.direct(name) if name in source_columns else Rule(name, UNDECIDED)
        for name in names
    )
    return Mapping(
        f"{source_table}_to_{target_table}", source_table, target_table, columns, rules
    )


def _live_columns(target_df: DataFrame) -> tuple[TargetColumn, ...]:
    """Infer column definitions from the target schema.

    Parquet stores no lengths or constraints. The first column is assumed to be the identity if it is integral.
    """
    has_identity = isinstance(target_df.schema[0].dataType, IntegralType)
    return tuple(
        TargetColumn(
            name,
            _SQL_NAMES.get(data_type, data_type),
            is_identity=has_identity and index == 0,
        )
        for index, (name, data_type) in enumerate(target_df.dtypes)
    )
