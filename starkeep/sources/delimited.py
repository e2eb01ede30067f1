"""Lossless reading and writing of tables as UTF-8 CSV.

Nulls are written as empty fields and empty strings as `""`. Quotes are escaped by doubling, and
backslashes are literal. Values may contain line breaks, which makes a file unsplittable, so such
exports should be spread over many files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starkeep.schema import Table

RAW_RECORD = "raw_record"

FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_delimited(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write `df` as CSV to the new directory `path`, with a header in each file."""
    writer = df.write.options(**FORMAT, maxRecordsPerFile=rows_per_file)
    writer.option("timestampNTZFormat", TIME_FORMAT).csv(path, lineSep="\n")


def read_delimited(
    spark: SparkSession,
    path: str,
    table: Table,
    line_sep: str = "\n",
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV export of `table`. The read fails if a header does not match the schema.

    The extra `RAW_RECORD` column holds the text of malformed records and is null otherwise.
    Spark parses only referenced columns, so stage the result before splitting off malformed rows.
    Set `single_line` if no record spans multiple lines, so large files can be read in parallel.
    """
    reader = spark.read.schema(table.plus(**{RAW_RECORD: "string"}).ddl).options(
        **FORMAT
    )
    return reader.csv(
        path,
        lineSep=line_sep,
        multiLine=not single_line,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
        # Empty fields are always null. A random sentinel prevents `""` from also being read as null.
        nullValue=uuid4().hex,
    )
