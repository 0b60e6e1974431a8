"""File sources and sinks: landing CSV and Parquet layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starload.session import scratch_dir

# CSV dialect of the landing files: header line, comma separator, double-quote
# quoting and backslash escape.  Values are kept byte for byte: no trimming,
# and only an empty field reads as null.
LANDING_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "encoding": "UTF-8",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a new Parquet folder in the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint: the rows are computed
    once, survive the loss of any executor, and cannot change if a later
    step is recomputed.  It costs one write (an eager ``checkpoint`` computes
    an uncached plan twice).
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, the layout of an exported source table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    file_name_column: str | None = "source_file",
    lower_case_headers: bool = True,
) -> DataFrame:
    """Read delivered CSV files by header name, every field a string.

    Columns are bound by the header, never by position.  Header names are
    lower-cased when asked.  When ``file_name_column`` is given and the files
    do not already carry it as a partition column, it holds the name of the
    file each row came from.
    """
    # The first line of each file; Spark itself would bind every file by the header of one of them.
    lines = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("at"), "_metadata")
    first = (
        lines.where("_metadata.file_block_start = 0").groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.min_by("value", "at").alias("header"))
    )
    groups = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()

    def read(files: list[str] | None) -> DataFrame:
        reader = spark.read.options(**LANDING_CSV_OPTIONS)
        if files is not None:
            names = reader.csv(files[0]).columns
            reader = reader.schema(StructType([StructField(n, StringType()) for n in names]))
        df = reader.csv(path)
        if file_name_column and file_name_column not in df.columns:
            df = df.withColumn(file_name_column, F.col("_metadata.file_name"))
        elif file_name_column:
            df = df.withColumn(file_name_column, F.col(file_name_column).cast("string"))
        if files is not None:
            df = df.where(F.col("_metadata.file_path").isin(files))
        return df.toDF(*[c.lower() for c in df.columns]) if lower_case_headers else df

    if len(groups) < 2:
        return read(None)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [read(g["files"]) for g in groups])


def with_line_numbers(
    df: DataFrame, file_column: str, block_column: str, first_line: int = 2, name: str = "line_no"
) -> DataFrame:
    """Number the rows of each file by their position in it (``first_line`` for the first row).

    ``df`` must come straight from a scan of single-line records and carry
    the scan's ``_metadata.file_path`` and ``_metadata.file_block_start`` as
    ``file_column`` and ``block_column``.  Within one block the scan keeps
    file order, which ``monotonically_increasing_id`` records before any
    shuffle.  Rows are numbered within their block (a block is read by one
    task, so no group exceeds one block), and each block is offset by the row
    counts of the earlier blocks of its file, from a table with one row per
    block.
    """
    read_order = df.withColumn("_read_order", F.monotonically_increasing_id())
    in_block = Window.partitionBy(file_column, block_column).orderBy("_read_order")
    numbered = read_order.withColumn("_in_block", F.row_number().over(in_block))
    blocks = numbered.groupBy(file_column, block_column).agg(F.count(F.lit(1)).alias("_block_rows"))
    earlier = Window.partitionBy(file_column).orderBy(block_column).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        file_column, block_column, F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        numbered.join(offsets, [file_column, block_column])
        .withColumn(name, (F.col("_offset") + F.col("_in_block") + F.lit(first_line - 1)).cast("long"))
        .drop("_read_order", "_in_block", "_offset")
    )


def delivered_file_name() -> F.Column:
    """Name of the delivered file a scanned row came from.

    A file kept in a ``source_file=<name>`` folder takes the name from the
    folder; any other file is known by its own name.
    """
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"source_file=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", F.url_decode(folder)).otherwise(F.col("_metadata.file_name"))


def scan_lines(df: DataFrame) -> DataFrame:
    """Raw lines of a text scan with their file name, file path and block start."""
    return df.select(
        delivered_file_name().alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )


def parse_csv_lines(
    lines: DataFrame,
    columns: list[str],
    file_column: str,
    block_column: str,
    line_column: str = "line_no",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Parse the raw lines of delivered CSV files into records bound by header name.

    ``lines`` comes straight from a text scan (``value`` per line) with the
    scan's file path and block start.  Every line is numbered by its
    position in its file, so blank lines keep their place; line 1 of each
    file is its header, and blank lines are not records.  Fields are bound to
    ``columns`` by the header names (case-insensitive), not by position.

    ``broken_line`` says what is wrong with a line that is no whole record: its
    number of fields is not the header's, or a quote stays open.  It is null for all others.
    """
    opts = {k: v for k, v in (options or LANDING_CSV_OPTIONS).items() if k in ("sep", "quote", "escape")}
    outside_quotes = F.lit(',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    headers = (
        lines.where(F.col(block_column) == 0).select(file_column, "value", F.monotonically_increasing_id().alias("_at"))
        .groupBy(F.col(file_column).alias("_header_file")).agg(F.min_by("value", "_at").alias("_header"))
        .withColumn("_width", F.regexp_count("_header", outside_quotes) + 1)
    )
    most = headers.agg(F.max("_width")).first()[0] or 1
    names = [f"_c{i}" for i in range(most)]
    schema = ", ".join(f"{c} string" for c in [*names, "_other"])

    def with_fields(df: DataFrame, line: str) -> DataFrame:
        """``df`` with the line's fields and, if it has not as many as its header, the line itself as ``_other``.

        A line gets a separator in front for each column that its header lacks, so one schema reads all of them.
        As a generated row, the record is parsed once, however many columns are taken from it.
        """
        padded = F.concat(F.repeat(F.lit(opts.get("sep", ",")), F.lit(most) - F.col("_width")), F.col(line))
        record = F.from_csv(padded, schema, {**opts, "columnNameOfCorruptRecord": "_other"})
        return df.select("*", F.inline_outer(F.array(record))).withColumn("_fields", F.array(*names)).drop(*names)

    numbered = with_line_numbers(lines, file_column, block_column, first_line=1, name=line_column)
    records = numbered.where((F.col(line_column) > 1) & (F.col("value") != ""))
    headers = with_fields(headers, "_header").select("_header_file", "_width", F.transform("_fields", F.lower).alias("_names"))
    joined = with_fields(records.join(headers, records[file_column] == headers["_header_file"], "left"), "value")
    bound = [F.get("_fields", F.array_position("_names", F.lit(c.lower())).cast("int") - 1).alias(c) for c in columns]
    plain = F.regexp_replace("value", r"\\.", "")  # without escaped characters
    open_quote = (F.regexp_count(plain, F.lit('"')) % 2 == 1) & plain.rlike('(^|,)"[^"]*$')
    broken = F.when(open_quote, F.lit("open quote")).when(F.col("_other").isNotNull(), F.lit("number of fields"))
    keep = [c for c in lines.columns if c not in ("value", block_column)]
    return joined.select(*keep, line_column, *bound, broken.alias("broken_line"))


def csv_write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write CSV files in the landing dialect, quoting what needs it."""
    writer = df.write.mode("errorifexists").options(
        header="true",
        sep=",",
        quote='"',
        escape="\\",
        escapeQuotes="true",
        quoteAll="true",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        encoding="UTF-8",
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def parquet_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every Parquet file of one or more folders; the schema comes from the footers."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def parquet_batch_write(df: DataFrame, path: str) -> None:
    """Land a batch unchanged as Snappy Parquet in its own folder.

    A retried batch replaces its own folder, so its rows are stored once.
    """
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole content of a Parquet folder.

    ``df`` must not read from ``path``: Spark deletes the folder before the
    plan runs.
    """
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def parquet_path_sql(spark: SparkSession, select_list: str, path: str) -> DataFrame:
    """Run SQL directly on an unregistered Parquet folder."""
    return spark.sql(f"SELECT {select_list} FROM parquet.`{path}`")
