"""Column functions that extract the components of a file path, ``folder/stem.extension``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, substring_index

_STEM_AND_SUFFIX = r"(?s)^(.+)\.([^.]*)\z"


def get_parent_path(path: Column) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, "(?s)^(.*)/", 1)


def get_file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def get_file_stem(path: Column) -> Column:
    return regexp_extract(get_file_name(path), _STEM_AND_SUFFIX, 1)


def get_file_extension(path: Column) -> Column:
    """Return the last extension in lowercase, without the dot. A leading dot does not start an extension."""
    return lower(regexp_extract(get_file_name(path), _STEM_AND_SUFFIX, 2))
