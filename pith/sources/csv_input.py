"""Strict readers for vertex and edge CSV files.

Fields are parsed by position and quotes are treated as literal characters. A file's first line is
always treated as its header, and duplicates of that line within the file are dropped too. Files are
read as splittable text because Spark's CSV reader skips blank lines, which count as malformed here,
and does not expose the header line.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from pith.errors import MalformedInputError
from pith.functions.parsing import parse_plain_id, parse_plain_name
from pith.plans.scratch import save, short_lived_scratch
from pith.sources.filesystem import Location
from pith.sources.marks import BYTE_ORDER_MARK, has_byte_order_mark


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as (file, in_first_split, line) rows."""
    return reader.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start = 0 AS in_first_split",
        "value AS line",
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Return (file, line) rows without each file's header or its duplicates in that file.

    ``lines`` must be the unshuffled output of ``read_text_lines``.
    """
    first_split = lines.where("in_first_split").withColumn(
        "position", monotonically_increasing_id()
    )
    first_lines = first_split.groupBy("file").agg(
        min_by("line", "position").alias("line")
    )
    # Materialize the headers so Spark knows their actual size when deciding whether to broadcast.
    with_bom_flag = first_lines.withColumn("marked", has_byte_order_mark("file"))
    headers = save(with_bom_flag, n_marked=count_if("marked"))
    join_keys = ["file", "line"]
    data_lines = lines.select(join_keys).join(headers.frame, join_keys, "left_anti")
    if not headers.measures["n_marked"]:
        return data_lines
    # The reader strips the BOM from the first line. Later lines are duplicates only if they have it.
    stripped_headers = headers.frame.where("marked").select(join_keys)
    raw_headers = stripped_headers.withColumn(
        "line", concat(lit(BYTE_ORDER_MARK), "line")
    )
    stripped_matches = lines.select(join_keys).join(
        stripped_headers, join_keys, "left_semi"
    )
    return data_lines.join(raw_headers, join_keys, "left_anti").union(
        stripped_matches.exceptAll(stripped_headers)
    )


def read_vertices(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read one (id, name) row per line. Eagerly raise ``MalformedInputError`` on any bad line."""
    line = col("line")
    return _read_and_validate(
        spark,
        path,
        header,
        {"id": parse_plain_id(line, 1), "name": parse_plain_name(line)},
    )


def read_edges(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read one (src, dst) row per line. Eagerly raise ``MalformedInputError`` on any bad line."""
    line = col("line")
    return _read_and_validate(
        spark,
        path,
        header,
        {"src": parse_plain_id(line, 1), "dst": parse_plain_id(line, 2)},
    )


def _read_and_validate(
    spark: SparkSession, path: str, header: bool, fields: dict[str, Column]
) -> DataFrame:
    """Parse and validate in one pass, materializing the typed rows to avoid rereading the text."""
    if Location(spark, path).is_empty_file():
        raise MalformedInputError(f"{path} is empty")
    lines = read_text_lines(spark.read, path)
    error_expr = (
        f"IF({' IS NULL OR '.join(fields)} IS NULL, concat(file, ': ', line), NULL)"
    )
    with short_lived_scratch() as keep:
        parsed_df = (drop_headers(lines) if header else lines).withColumns(fields)
        saved_rows = save(
            parsed_df.selectExpr(*fields, f"{error_expr} AS problem"),
            n_malformed=count("problem"),
            example=F.min("problem"),
        )
        if n_malformed := saved_rows.measures["n_malformed"]:
            raise MalformedInputError(
                f"{n_malformed} line(s) are not {','.join(fields)}, "
                f"such as {saved_rows.measures['example']!r}"
            )
        return keep(saved_rows).frame.drop("problem")
