"""Reading the twelve source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SourceError(RuntimeError):
    """A source table is missing or cannot be read."""


class Sources:
    """The source tables of one run, as lazy DataFrames. Each is an attribute, opened when first used."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load
        self._tables: dict[str, DataFrame] = {}
        self._row_counts: dict[str, int] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def bounded(self, name: str, max_rows: int) -> bool:
        """True when table ``name`` has at most ``max_rows`` rows.

        Counts at most ``max_rows + 1`` rows, once per table and run.
        """
        if name not in self._row_counts:
            self._row_counts[name] = self.table(name).limit(max_rows + 1).count()
        return self._row_counts[name] <= max_rows

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in SOURCE_TABLES]

    def replace(self, **tables: DataFrame) -> Sources:
        return Sources(lambda name: tables[name] if name in tables else self.table(name))


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Only the declared columns are exposed, so column pruning and filter pushdown
    work on every later projection. A column that is missing, renamed or of another
    type raises :class:`SourceError`: read by the declared schema, it would be NULL.
    """
    path = table_path(location, name)
    try:
        stored = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema}
    except AnalysisException as exc:  # the path is missing or not a Parquet table
        raise SourceError(f"cannot read source table {name!r} at {path}: {exc}") from exc
    for declared in SOURCE_SCHEMAS[name]:
        found = stored.get(declared.name.lower())
        if found != declared.dataType:
            what = "is missing" if found is None else f"has type {found.simpleString()}"
            raise SourceError(f"source table {name!r}: column {declared.name!r} {what}, expected {declared.dataType.simpleString()}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def read_sources(spark: SparkSession, location: str) -> Sources:
    """The twelve source tables found under ``location`` (``<name>.parquet``)."""
    return Sources(lambda name: read_table(spark, location, name))


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap in-memory frames (tests, other catalogs) as sources, cast to the declared schemas."""
    from pyspark.sql import functions as F

    out = {}
    for name in SOURCE_TABLES:
        schema = SOURCE_SCHEMAS[name]
        df = frames[name]
        out[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Sources(out.__getitem__)
