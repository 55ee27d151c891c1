"""Catalog of the six crash tables, lazily loaded from Parquet, CSV or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.functions.aggregates import total
from wreckoner.functions.sql import quoted
from wreckoner.operators.frames import union_by_name
from wreckoner.schema import (
    CHARGES,
    DAMAGES,
    ENDORSEMENTS,
    PERSONS,
    RESTRICTIONS,
    TABLES,
    UNITS,
    Table,
    get_table,
)
from wreckoner.session import run_concurrently
from wreckoner.sources import files
from wreckoner.sources.csv_tables import (
    CsvFormat,
    InputError,
    MissingColumnError,
    read_csv_by_name,
    require_columns,
)


class Catalog:
    """The crash tables of one dataset. Each table is opened only on first access."""

    def __init__(self, loader: Callable[[Table], DataFrame]):
        self._load = cache(loader)

    def __getitem__(self, table: Table | str) -> DataFrame:
        return self._load(get_table(table) if isinstance(table, str) else table)

    @property
    def persons(self) -> DataFrame:
        return self[PERSONS]

    @property
    def units(self) -> DataFrame:
        return self[UNITS]

    @property
    def charges(self) -> DataFrame:
        return self[CHARGES]

    @property
    def damages(self) -> DataFrame:
        return self[DAMAGES]

    @property
    def restrictions(self) -> DataFrame:
        return self[RESTRICTIONS]

    @property
    def endorsements(self) -> DataFrame:
        return self[ENDORSEMENTS]

    @classmethod
    def of(cls, **dfs: DataFrame) -> Catalog:
        """Build a catalog from existing DataFrames, e.g. ``Catalog.of(persons=..., units=...)``."""
        dfs_by_table = {get_table(name): df for name, df in dfs.items()}
        return cls(lambda table: _get_table_setting(dfs_by_table, table))

    def load(self, spark: SparkSession, tables: Iterable[Table]) -> Catalog:
        """Eagerly open the given tables in parallel to fail fast on invalid inputs."""
        run_concurrently(spark, self._load, tables)
        return self

    def where(self, condition: Column) -> Catalog:
        """Return a catalog with every table filtered by a condition on their shared columns."""
        return Catalog(lambda table: self[table].where(condition))

    def create_views(self, tables: Iterable[Table] = TABLES, prefix: str = "") -> None:
        """Register the tables as temporary views for use in ``spark.sql``."""
        for table in tables:
            self[table].createOrReplaceTempView(prefix + table.name)


def folder_paths(data_dir: str) -> dict[str, str]:
    """Map each table name to its path under ``data_dir``, e.g. ``crash_persons.parquet``."""
    return {
        table.name: files.join(data_dir, f"{table.name}.parquet") for table in TABLES
    }


def open_folder(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a catalog of the Parquet tables in a directory."""
    return open_parquet(spark, folder_paths(data_dir))


def open_parquet(spark: SparkSession, paths: Mapping[str, str]) -> Catalog:
    """Create a catalog of Parquet tables from a mapping of table name to path."""
    return _open_catalog(paths, lambda table, path: spark.read.parquet(path))


def open_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    csv_format: CsvFormat = CsvFormat(),
    type_all: bool = True,
) -> Catalog:
    """Create a catalog of CSV tables from a mapping of table name to path.

    Columns are resolved by header name, and extra columns are kept as strings. Values that fail to
    cast become null. With ``type_all=False`` only the required columns are cast, and the others
    are null only where the field is empty in the row's source file: a model year of ``NA`` is
    preserved, and a column present only in other files is filled with an empty string.
    """

    def read_table(table: Table, path: str) -> DataFrame:
        df = read_csv_by_name(
            spark, path, csv_format, table.required, None if type_all else ""
        )
        cols_to_cast = table.types if type_all else table.required
        casts = {
            name: f"try_cast({name} AS {table.types[name]}) AS {name}"
            for name in cols_to_cast
        }
        return df.selectExpr(*(casts.get(name, quoted(name)) for name in df.columns))

    return _open_catalog(paths, read_table)


def _get_table_setting(settings: Mapping, table: Table):
    if table not in settings:
        raise InputError(f"no input is configured for {table.name}")
    return settings[table]


def _open_catalog(
    paths: Mapping[str, str], read_table: Callable[[Table, str], DataFrame]
) -> Catalog:
    paths_by_table = {get_table(name): path for name, path in paths.items()}

    def load_table(table: Table) -> DataFrame:
        path = _get_table_setting(paths_by_table, table)
        try:
            df = read_table(table, path)
            require_columns([name.lower() for name in df.columns], table.required, path)
        except MissingColumnError as error:
            raise InputError(f"{table.name} {error}") from error
        except (AnalysisException, InputError) as error:
            raise InputError(f"{table.name}: {error}") from error
        return df

    return Catalog(load_table)


def describe(catalog: Catalog, tables: Iterable[Table] = TABLES) -> DataFrame:
    """Count rows, columns, distinct crashes, null values and text characters per table."""

    def describe_table(table: Table) -> DataFrame:
        df = catalog[table]
        null_exprs = [f"int({quoted(name)} IS NULL)" for name in df.columns]
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        length_exprs = [
            f"coalesce(char_length({quoted(name)}), 0)" for name in string_cols
        ]
        per_crash_df = df.groupBy("crash_id").agg(
            F.count("*").alias("n_rows"),
            F.expr(f"sum({' + '.join(null_exprs)}) AS n_null_cells"),
            F.expr(f"sum({' + '.join(['0L', *length_exprs])}) AS n_text_chars"),
        )
        return per_crash_df.select(
            F.lit(table.name).alias("source"),
            total("n_rows").alias("n_rows"),
            F.lit(len(null_exprs)).alias("n_columns"),
            F.count("crash_id").alias("n_crashes"),
            total("n_null_cells").alias("n_null_cells"),
            total("n_text_chars").alias("n_text_chars"),
        )

    return union_by_name(describe_table(table) for table in tables)
