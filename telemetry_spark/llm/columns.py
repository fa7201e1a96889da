"""Names for helper columns that leave the columns of a table alone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has; case does not tell names apart."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with the columns of these ``names`` renamed, and the new name of each of its columns."""
    taken = {n.lower() for n in names}
    new = {}
    for column in df.columns:
        new[column] = free_name(df, f"_{column}") if column.lower() in taken else column
    return df.select(*(F.col(f"`{old}`").alias(name) for old, name in new.items())), new
