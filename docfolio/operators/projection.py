"""Projections that include or exclude document fields by dotted path."""

import warnings
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from docfolio.operators.versions import KEY

Projection = Iterable[str] | Mapping[str, bool]


def project(df: DataFrame, projection: Projection | None) -> DataFrame:
    """Apply a projection: a list of paths to keep, or a mapping of paths all to true (keep) or all to false (drop).

    Paths traverse structs and arrays of structs, and unmatched paths are ignored. The key column is always kept.
    Included fields are returned in the order listed.
    """
    if not projection:
        return df
    if isinstance(projection, str):
        projection = [projection]
    path_flags = (
        dict(projection)
        if isinstance(projection, Mapping)
        else dict.fromkeys(projection, True)
    )
    include_key = path_flags.pop(KEY, None)
    if len(set(map(bool, path_flags.values()))) > 1:
        raise ValueError(
            "A projection either includes fields or excludes them, not both."
        )
    if include_key is not None and not include_key:
        warnings.warn(
            f"The key {KEY} was kept although the projection excludes it.", stacklevel=2
        )
    include = any(path_flags.values()) if path_flags else bool(include_key)
    paths = [
        tuple(path.split("."))
        for path in ([KEY, *path_flags] if include else path_flags)
    ]
    return df.to(_prune_type(df.schema, paths, include))


def _prune_type(
    data_type: DataType, paths: list[tuple[str, ...]], include: bool
) -> DataType | None:
    """Return the pruned type, or None if nothing remains. ``paths`` are relative; an empty path is the whole value."""
    if () in paths:
        return data_type if include else None
    if paths and isinstance(data_type, ArrayType):
        element_type = _prune_type(data_type.elementType, paths, include)
        return None if element_type is None else ArrayType(element_type)
    if paths and isinstance(data_type, StructType):
        fields = []
        matched_names = dict.fromkeys(
            path[0] for path in paths if path[0] in data_type.names
        )
        for name in matched_names if include else data_type.names:
            pruned_type = _prune_type(
                data_type[name].dataType,
                [path[1:] for path in paths if path[0] == name],
                include,
            )
            if pruned_type is not None:
                fields.append(StructField(name, pruned_type))
        return StructType(fields) if fields else None
    return None if include else data_type
