"""Structured Streaming versions of the load steps.

Sources are file streams (Parquet files of source rows, or delivered CSV
landing files) read with a fixed schema; every query keeps its progress in a
checkpoint folder and can be stopped and restarted at any point.  Append
sinks use the Parquet file sink, whose commit log makes each micro-batch
land once; result tables and per-batch loads publish through a lake
manifest (``starload.streaming.sinks``).

``run_to_end`` drives a query with ``trigger(availableNow=True)``: it
processes everything that has arrived and stops, which is how a scheduled
job runs a stream.  A long-running job starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starload.functions.columns import date_of_date_id
from starload.operators.incremental import is_new, watermark_advance
from starload.plans.landing import LANDING_TEXT_COLUMNS, convert_landing, quarantined
from starload.plans.loads import (
    add_measures,
    dimension_entries,
    extract_to_bronze,
    merge_fact,
    stage_fact_rows,
    update_dimensions,
)
from starload.plans.sales import (
    CURSOR,
    DIMENSIONS,
    INSERTED_AT,
    SOURCE_COLUMNS,
    build_silver,
)
from starload.sources.files import parquet_overwrite, parquet_scan, parse_csv_lines, scan_lines
from starload.sources.store import WATERMARK, Lake
from starload.streaming.sinks import PartSink, UpsertSink, already_committed, commit_batch


# ---------------------------------------------------------------------------
# Sources

def files_per_batch(spark: SparkSession, path: str, batches: int = 12, least: int = 1) -> int:
    """Files per micro-batch that take what lies under ``path`` in ``batches`` micro-batches or fewer.

    Every micro-batch has a fixed cost, and some rewrite parts of their result table.  With a fixed number of
    files, catching up with a backlog would need ever more of them; so they grow with the backlog instead.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("length").count()
    return max(least, -(-files // batches))


def source_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Source rows arriving as Parquet files under ``path`` (files taken oldest first)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landing_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered landing CSV files as they arrive: one row per physical line, with its file.

    Lines are parsed per micro-batch (:func:`landing_to_source`), which
    numbers them by position so a record keeps its line number even after
    blank lines.  A file in a ``source_file=<name>`` folder takes its name
    from the folder, any other file from its own name.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return scan_lines(reader.load(path))


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with an available-now trigger and wait until it has consumed everything."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------------------
# Append streams


def land_to_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Land every arriving source row unchanged in a bronze Parquet folder, each once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
    )
    return run_to_end(writer)


def stream_to_silver(stream: DataFrame, silver_path: str, checkpoint: str) -> StreamingQuery:
    """Refine arriving source rows straight into silver (append)."""
    writer = (
        build_silver(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
    )
    return run_to_end(writer)


def dedup_to_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> DataFrame:
    """Drop exact repeated rows before they reach bronze; returns the bronze rows.

    Repeats of one insert share its ``inserted_at``, so bronze is stored by insert day and a
    micro-batch is compared only with the stored rows of its own days.  Every batch writes its own
    folder, over itself if it is repeated, and ignores what later batches left.  However late a
    row arrives and however the files fall into batches, each distinct row lands once.
    New and stored rows are shuffled together, once, and stay where they are for the write.
    """
    day = F.coalesce(F.col(INSERTED_AT).cast("date").cast("string"), F.lit("none"))
    stored_as = StructType([*stream.schema, StructField("batch", LongType()), StructField("insert_day", StringType())])

    def stored(spark: SparkSession, days: str = "*") -> DataFrame:  # only the folders of these days are listed
        return spark.read.schema(stored_as).option("basePath", bronze_path).parquet(f"{bronze_path}/batch=*/insert_day={days}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("landed", F.lit(False))
        if batch_id > 0:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            landed = stored(batch.sparkSession, f"{{{','.join(['none', *days])}}}").where(F.col("batch") < batch_id)
            rows = rows.union(landed.select(*batch.columns, F.lit(True)))
        # By day, and within a large day by the hash of the row: a live stream brings one day at a time.
        place = {"insert_day": day, "row_hash": F.xxhash64(*batch.columns)}
        dealt = rows.withColumns(place).repartitionByRange(*place)
        fresh = dealt.groupBy(*batch.columns, *place).agg(F.max("landed").alias("landed")).where("not landed")
        by_day = fresh.drop("row_hash", "landed").write.mode("overwrite").partitionBy("insert_day")
        by_day.parquet(f"{bronze_path}/batch={batch_id}")

    # An empty first folder, so that there is always one to read.
    nothing = stream.sparkSession.createDataFrame([], stream.schema)
    nothing.write.mode("overwrite").parquet(f"{bronze_path}/batch=-1/insert_day=none")
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    return stored(stream.sparkSession).select(*stream.columns)


# ---------------------------------------------------------------------------
# Running aggregations into result tables


def year_branch_totals(stream: DataFrame) -> DataFrame:
    """Running lines, units and revenue per (year, branch name); every row counts."""
    return stream.groupBy("year", "branch_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"),
    )


def hourly_inserts(stream: DataFrame) -> DataFrame:
    """Rows and revenue per whole hour of insertion.

    No row is too late: the state is one row per hour, under nine thousand a year.  Hours are
    those of the insert times as written, whatever the session's time zone.
    """
    past_the_hour = F.make_dt_interval(mins=F.minute(INSERTED_AT), secs=F.expr(f"extract(SECOND FROM {INSERTED_AT})"))
    return (
        stream.groupBy((F.col(INSERTED_AT) - past_the_hour).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"))
        .where(F.col("window_start").isNotNull())
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "rows",
            "revenue",
        )
    )


def daily_revenue_late_cutoff(stream: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per sale date, without rows inserted more than ``days`` days after their sale.

    Each row is judged by its own two dates, so arrival order does not matter.
    """
    late = F.date_diff(F.col(INSERTED_AT).cast("date"), F.col("sale_date")) > days
    return (
        stream.withColumn("sale_date", date_of_date_id(CURSOR))
        .where(F.col("sale_date").isNotNull() & ~F.coalesce(late, F.lit(False)))
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"))
    )


def run_into_table(aggregated: DataFrame, lake: Lake, table: str, keys: list[str], checkpoint: str) -> DataFrame:
    """Keep a result table up to date from an aggregation (update mode); returns the table.

    The running state is a summary, and every micro-batch opens and stores each of its partitions.
    So a new stream gets one for each core at most, however many the session's large shuffles need.
    """
    spark = aggregated.sparkSession
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    few = min(int(partitions), spark.sparkContext.defaultParallelism)
    sink = UpsertSink(lake, table, keys)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    spark.conf.set("spark.sql.shuffle.partitions", str(few))
    try:
        run_to_end(writer)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    result = sink.result()
    if result is None:
        return aggregated.sparkSession.createDataFrame([], aggregated.schema)
    return result


# ---------------------------------------------------------------------------
# Per-batch loads


def cursor_extract(stream: DataFrame, lake: Lake, checkpoint: str) -> list[str]:
    """Apply the date cursor per micro-batch: land rows above the cursor so far, then advance it.

    Returns the bronze batch folders committed so far.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = lake.state()
        if already_committed(state, "cursor", batch_id):
            return
        lo = state.watermark
        hi = batch.agg(F.max(CURSOR)).first()[0]
        entries: dict[str, str | None] = {}
        if is_new(lo, hi):
            run = state.run + 1
            path = lake.bronze_path(run)
            cond = F.col(CURSOR) <= F.lit(hi)
            if lo is not None:
                cond = cond & (F.col(CURSOR) > F.lit(lo))
            batch.where(cond).write.mode("overwrite").parquet(path)
            entries = {f"bronze/{run:06d}": path, WATERMARK: watermark_advance(lo, hi)}
        commit_batch(lake, state, "cursor", batch_id, entries)

    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    return lake.state().bronze_batches()


INSERT_YEAR = "insert_year"


def cursor_extract_by_year(stream: DataFrame, lake: Lake, arrivals: str, checkpoint: str, ended: bool = False) -> list[str]:
    """Apply the date cursor once per calendar year of insertion, however the rows fall into micro-batches.

    Arriving rows are first stored by insert year in ``arrivals``.  Then each complete year, in order, lands
    its rows above the cursor as one bronze batch; batch, cursor and year are committed together, so a
    restart repeats nothing.  A year is complete once a later one has arrived, or, with ``ended``,
    when the source delivers no more.  Rows of a year that was taken before wait for the next one.
    Returns the bronze batch folders committed so far.
    """
    stored_as = StructType([*stream.schema, StructField("batch", LongType()), StructField(INSERT_YEAR, LongType())])
    taken = int(lake.state().entries.get(INSERT_YEAR, 0))

    def store(batch: DataFrame, batch_id: int) -> None:
        year = F.greatest(F.year(INSERTED_AT), F.lit(taken + 1))
        batch.withColumn(INSERT_YEAR, year).write.mode("overwrite").partitionBy(INSERT_YEAR).parquet(f"{arrivals}/batch={batch_id}")

    lake.spark.createDataFrame([], stored_as).drop("batch", INSERT_YEAR).write.mode("overwrite").parquet(f"{arrivals}/batch=-1/{INSERT_YEAR}=0")
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store))
    arrived = lake.spark.read.schema(stored_as).parquet(arrivals)
    latest = arrived.where(F.col(INSERT_YEAR) > taken).groupBy(INSERT_YEAR).agg(F.max(CURSOR)).orderBy(INSERT_YEAR).collect()
    for year, hi in latest if ended else latest[:-1]:
        state = lake.state()
        run, entries = state.run + 1, {INSERT_YEAR: str(year)}
        if is_new(state.watermark, hi):
            extract_to_bronze(lake, arrived.where(F.col(INSERT_YEAR) == year).select(*stream.columns), run, state.watermark, hi)
            entries |= {f"bronze/{run:06d}": lake.bronze_path(run), WATERMARK: hi}
        lake.commit(run, entries)
    return lake.state().bronze_batches()


def landing_to_source(stream: DataFrame, lake: Lake, checkpoint: str) -> PartSink:
    """Convert arriving landing files; good rows go to the source, bad rows to quarantine."""

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        batch = parse_csv_lines(batch, LANDING_TEXT_COLUMNS, "_file", "_block").drop("_file")
        converted = convert_landing(batch)
        good = converted.where(F.size("_bad_columns") == 0).select(
            "source_file", "line_no", *SOURCE_COLUMNS
        )
        return {"source": good, "quarantine": quarantined(batch)}

    sink = PartSink(lake, "landing", split)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    return sink


def star_upsert(stream: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Run the dimension and fact upserts on every micro-batch of the source stream.

    A batch becomes silver rows in a folder of its own.  Its measures are added to the fact rows of
    their keys, and a member takes the batch's name only if no later sale has named it.  So a batch
    reads none of the earlier ones, no sale is lost, and neither the order of arrival nor the size
    of the batches changes the star.  Tables and batch id are committed together: a repeated batch
    adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = lake.state()
        if already_committed(state, "star", batch_id):
            return
        path = f"{lake.root}/silver/batch={batch_id}"
        parquet_overwrite(build_silver(batch.where(F.col(CURSOR).isNotNull())), path)
        silver, run = parquet_scan(lake.spark, path), state.run + 1
        updates = update_dimensions(lake, run, DIMENSIONS, silver, state)
        rows = stage_fact_rows(lake, run, silver, {t: u.path for t, u in updates.items()})
        entries = dimension_entries(updates)
        entries.update(merge_fact(lake, run, rows, state, add_measures, dealt=True))
        commit_batch(lake, state, "star", batch_id, entries)

    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
