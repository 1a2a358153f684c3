"""Intermediate tables in the shared work folder, and column names that do not clash."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from icuwave.session import shared_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet into the folder all executors share and reads it back.

    Later stages then start from files that survive a lost executor, read only the columns they
    need, and the planner knows the table's real size, by which it chooses between broadcast and
    shuffle joins.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/icuwave-llm/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_own_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets ``operator(table, ...)`` use column names that start with an underscore for itself.

    The table's own columns of such names are renamed while it works, also where an argument names
    them, and get their names back in the result.
    """
    @wraps(operator)
    def guarded(table: DataFrame, *args, **options) -> DataFrame:
        away = {c: f"column {i} {c}" for i, c in enumerate(table.columns) if c.startswith("_")}
        if not away:
            return operator(table, *args, **options)

        def renamed(value):
            return away.get(value, value) if isinstance(value, str) else value

        result = operator(table.withColumnsRenamed(away), *map(renamed, args),
                          **{name: renamed(value) for name, value in options.items()})
        return result.withColumnsRenamed({new: old for old, new in away.items()})

    return guarded
