"""Storage for loaded extracts: one typed table per feed, plus a quarantine for rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckoner.functions.csv_fields import try_cast_sql
from wreckoner.functions.sql import string_array_sql
from wreckoner.operators.frames import empty_frame
from wreckoner.schema import TABLES, Table
from wreckoner.sources import files
from wreckoner.sources.catalog import Catalog
from wreckoner.sources.extracts import (
    FILE_KEY,
    check_headers,
    validate_lines,
    column_names_by_feed_sql,
)

# Column types across all feeds. Extracts do not include the arrival timestamp, received_ts.
_COLUMN_TYPES = {
    name: dtype
    for table in TABLES
    for name, dtype in table.types.items()
    if name != "received_ts"
}

# An empty partition value is read back as null. Feeds are never null, so restore the empty string.
_STORED_FEED = "coalesce(feed, '') AS feed"


class ExtractStore:
    """A directory of loaded extracts.

    ``files`` holds header validation results, ``lines/verdict=accepted`` one typed table per feed,
    and ``lines/verdict=quarantined`` the rejected lines. Both partitions are written in one pass.
    """

    def __init__(self, spark: SparkSession, path: str, file_id_type: str = "bigint"):
        self.spark = spark
        self.path = path
        self._file_id_type = file_id_type

    def replace(self, lines: DataFrame) -> None:
        """Load ``lines``, overwriting all previously loaded data."""
        for name in ("files", "lines"):
            table_path = files.join(self.path, name)
            files.require_safe_overwrite(self.spark, table_path, "batch=.*|verdict=.*")
        self._load(lines, 0, "static")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Load complete files as a new batch. Reloading a batch overwrites only that batch."""
        self._load(lines, batch_id, "dynamic")

    def _load(self, lines: DataFrame, batch_id: int, overwrite_mode: str) -> None:
        def write(df: DataFrame, name: str, *partition_by: str) -> None:
            writer = df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
                *partition_by, "batch"
            )
            writer = writer.option("partitionOverwriteMode", overwrite_mode)
            writer.parquet(files.join(self.path, name), mode="overwrite")

        headers = _with_column_positions(check_headers(lines))
        write(headers, "files")
        stored_headers = self._read(
            f"files/batch={batch_id}", headers.drop(*FILE_KEY).schema.toDDL()
        )
        write(
            _to_typed_records(validate_lines(lines, stored_headers)),
            "lines",
            "verdict",
            "feed",
        )

    def _read(self, name: str, columns_ddl: str) -> DataFrame:
        schema = f"file_id {self._file_id_type}, feed string, batch int, {columns_ddl}"
        table_path = files.join(self.path, name)
        if not files.exists(self.spark, table_path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(table_path)

    def _lines(self, columns_ddl: str) -> DataFrame:
        return self._read("lines", f"verdict string, line_no bigint, {columns_ddl}")

    def headers(self) -> DataFrame:
        """Return the header validation result for each loaded file."""
        columns_ddl = "n_columns int, missing string, accepted boolean, n_lines bigint"
        return self._read("files", columns_ddl).drop("batch")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their original text and rejection reason."""
        lines = self._lines("line_text string, reason string")
        return lines.where("verdict = 'quarantined'").selectExpr(
            "file_id", "line_no", _STORED_FEED, "line_text", "reason"
        )

    def accepted(self, table: Table) -> DataFrame:
        """Return the valid lines of one feed as typed rows.

        In addition to the table's columns, each row has ``file_id``, ``line_no``, any
        ``extra_fields`` from its file, and ``complete``, which is true if no field was empty.
        """
        columns = [name for name in table.types if name in _COLUMN_TYPES]
        lines = self._lines(
            f"{table.ddl}, extra_fields map<string, string>, complete boolean"
        )
        feed_df = lines.where(f"verdict = 'accepted' AND feed = '{table.feed}'")
        return feed_df.select(
            "file_id", "line_no", *columns, "extra_fields", "complete"
        )

    def catalog(self) -> Catalog:
        """Return a catalog of the accepted rows for the standard analyses.

        A row contains a null if and only if its source line had a missing value, regardless of
        which columns other files have.
        """
        complete_sql = "nullif(complete, false) AS complete"
        return Catalog(
            lambda table: self.accepted(table).selectExpr(*table.required, complete_sql)
        )

    def totals(self) -> DataFrame:
        """Count the loaded and rejected files and lines per feed."""
        per_file = self.headers().selectExpr(
            "feed", "accepted AS good_file", "NULL AS verdict"
        )
        per_line = self._lines("reason string").selectExpr(
            _STORED_FEED, "NULL AS good_file", "verdict"
        )
        return (
            per_file.union(per_line)
            .groupBy("feed")
            .agg(
                F.expr("count(good_file) AS n_files"),
                F.expr("count_if(NOT good_file) AS n_rejected_files"),
                F.expr("count_if(verdict = 'accepted') AS n_accepted_lines"),
                F.expr("count_if(verdict = 'quarantined') AS n_rejected_lines"),
            )
        )


def _with_column_positions(headers: DataFrame) -> DataFrame:
    """Add the positions of the known and extra columns, computed once per file."""
    expected_sql = column_names_by_feed_sql(
        {t.feed: [c for c in t.types if c in _COLUMN_TYPES] for t in TABLES}
    )

    def positions_sql(names_sql: str) -> str:
        return f"transform({names_sql}, name -> int(array_position(names, name) - 1))"

    return headers.selectExpr(
        "*", f"array_except(names, {expected_sql}) AS extra_names"
    ).selectExpr(
        "*",
        f"{positions_sql(string_array_sql(_COLUMN_TYPES))} AS slots",
        f"{positions_sql('extra_names')} AS extra_slots",
    )


def _to_typed_records(validated_df: DataFrame) -> DataFrame:
    """Map valid lines to typed columns by header name, keeping the raw text of invalid lines."""
    extra_values_sql = "transform(extra_slots, slot -> nullif(get(fields, slot), ''))"
    metadata_columns = [*FILE_KEY, "line_no", "reason"]
    raw_df = validated_df.withColumn(
        "fields", F.expr("if(reason IS NULL, fields, NULL)")
    ).selectExpr(
        *metadata_columns,
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "NOT array_contains(fields, '') AS complete",
        f"""if(
            reason IS NULL AND size(extra_names) > 0, map_from_arrays(extra_names, {extra_values_sql}), NULL
        ) AS extra_fields""",
        *(
            f"get(fields, get(slots, {i})) AS {name}"
            for i, name in enumerate(_COLUMN_TYPES)
        ),
    )
    return raw_df.selectExpr(
        "if(reason IS NULL, 'accepted', 'quarantined') AS verdict",
        *metadata_columns,
        "line_text",
        "complete",
        "extra_fields",
        *(
            f"{try_cast_sql(name, dtype)} AS {name}"
            for name, dtype in _COLUMN_TYPES.items()
        ),
    )
