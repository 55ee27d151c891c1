"""Read a directory of delivered CSV files into the lines table used for extract validation.

A file's feed is derived from its path: either a ``feed=persons`` directory at any depth or an
immediate parent named ``persons``. Its ``file_id`` is its path. Lines end in LF or CRLF by default.
A custom ``line_end`` becomes the only record delimiter, and a bare line feed is treated as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wreckoner.functions.csv_fields import BYTE_ORDER_MARK
from wreckoner.operators.frames import spread
from wreckoner.operators.skew import lookup_join
from wreckoner.sources.scratch import materialize

_BLOCK_KEY = ["file_id", "block"]


def read_text(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    line_end: str = "\n",
) -> DataFrame:
    """Read the raw lines under ``paths`` using ``spark.read`` or ``spark.readStream``.

    Spark splits large files into blocks and reads them in parallel.
    """
    return reader.text(paths, lineSep=line_end, recursiveFileLookup=True).selectExpr(
        "value",
        "_metadata.file_path AS file_id",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
    )


def number_lines(
    text_df: DataFrame, scratch_dir: str | None = None, line_end: str = "\n"
) -> DataFrame:
    """Add feed names and line numbers to the output of :func:`read_text`.

    Rows in a block get consecutive IDs as they are read, so a line's number is its position in
    the block plus the line count of the file's preceding blocks. The rows are materialized under
    ``scratch_dir`` to keep those IDs stable.
    """
    sep_bytes = len(line_end.encode())
    lines = materialize(
        text_df.withColumn("serial", F.monotonically_increasing_id()), scratch_dir
    )
    blocks = lines.groupBy(*_BLOCK_KEY, "file_size").agg(
        F.expr("max(serial) AS last_serial"),
        F.expr("count(*) AS n_lines"),
        F.expr(f"sum(octet_length(value) + {sep_bytes}) AS n_bytes"),
    )
    feed_dir_sql = r"""coalesce(
        nullif(regexp_extract(file_id, '.*/feed=([^/]+)/', 1), ''),
        regexp_extract(file_id, '([^/]*)/[^/]*$', 1)
    )"""
    # The reader strips the BOM, so detect it by comparing the file size with the bytes read.
    # Restore it, because a repeated header is only detected by an exact match with the header.
    blocks = blocks.selectExpr(
        *_BLOCK_KEY,
        f"url_decode(replace({feed_dir_sql}, '+', '%2B')) AS feed",
        "sum(n_lines) OVER (PARTITION BY file_id ORDER BY block) - last_serial AS shift",
        f"file_size - sum(n_bytes) OVER (PARTITION BY file_id) IN (3, {3 - sep_bytes}) AS marked",
    )
    bom_sql = f"if(marked AND serial + shift = 1, '{BYTE_ORDER_MARK}', '')"
    block_bytes = "2 * octet_length(file_id) + 128"
    joined_df = lookup_join(
        spread(lines), materialize(blocks, scratch_dir), _BLOCK_KEY, block_bytes
    )
    strip_cr_sql = r"if(endswith(value, '\r'), left(value, len(value) - 1), value)"
    line_sql = strip_cr_sql if line_end == "\n" else "value"
    return joined_df.selectExpr(
        "file_id",
        "feed",
        "serial + shift AS line_no",
        f"concat({bom_sql}, {line_sql}) AS line_text",
    )
