"""Expected query results, computed by the reference implementation.

Each function has the same module name and function name as its query. It takes the input tables and
yields dicts, which may include fields that the query does not return.
"""

from tests.model.answers import (
    cells,
    ingestion,
    loading,
    mappings,
    matching,
    production,
    profiles,
    streams,
    validation,
)


def get_query_model(name):
    """Return the reference implementation of the named query, or ``None`` if there is none."""
    modules = (
        cells,
        ingestion,
        loading,
        mappings,
        matching,
        production,
        profiles,
        streams,
        validation,
    )
    return next(
        (getattr(module, name) for module in modules if hasattr(module, name)), None
    )
