"""Table maintenance: the one-off report migration and positional appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.schemas import REPORT_SCHEMA


class WidthError(ValueError):
    """A frame has another number of columns than the table it goes into."""


def swap_columns(df: DataFrame, a: str, b: str, cast_to: str | None = None) -> DataFrame:
    """Exchange the *names* of columns ``a`` and ``b``; values stay in position.

    Applying it twice restores the original names. ``cast_to`` optionally gives
    both columns one type (the migration declares both ids as integers).
    """
    names = []
    for name in df.columns:
        names.append(b if name == a else a if name == b else name)
    out = df.toDF(*names)
    if cast_to is not None:
        out = out.withColumns({a: F.col(a).cast(cast_to), b: F.col(b).cast(cast_to)})
    return out


def add_columns(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Append nullable columns, NULL on every existing row."""
    return df.withColumns({name: F.lit(None).cast(typ) for name, typ in fields})


# The two columns the report gained after its first release.
ADDED_COLUMNS = [("customerLvl", "string"), ("baseSalePriceOfPart", "double")]


def migrate_report(old: DataFrame) -> DataFrame:
    """Bring a 23-column report whose 18th and 19th column names are exchanged
    to the current 25-column layout.

    The 18th column is renamed ``customerOrderId`` and the 19th ``customerId``
    (values stay in position, both ``bigint``); ``customerLvl`` and
    ``baseSalePriceOfPart`` are added as NULL. Row count is unchanged.
    """
    if len(old.columns) != len(REPORT_SCHEMA.fields) - len(ADDED_COLUMNS):
        raise WidthError(f"expected a 23-column report, got {len(old.columns)} columns")
    swapped = swap_columns(old, "customerOrderId", "customerId", cast_to="bigint")
    return add_columns(swapped, ADDED_COLUMNS)


def by_position(frame: DataFrame, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Rename and cast ``frame``'s columns to ``schema`` by position.

    Raises :class:`WidthError` when the column counts differ.
    """
    if len(frame.columns) != len(schema.fields):
        raise WidthError(
            f"frame has {len(frame.columns)} columns, the table has {len(schema.fields)}"
        )
    renamed = frame.toDF(*[f.name for f in schema.fields])
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_by_position(report: DataFrame, frame: DataFrame) -> DataFrame:
    """``report``'s rows followed by ``frame``'s rows, matched by column position."""
    return report.unionByName(by_position(frame, report.schema))
