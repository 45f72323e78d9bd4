"""Structured Streaming jobs over trip rows arriving as Parquet files.

All jobs keep their progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows:

* ``start_bronze_stream`` appends lineage-stamped rows to a bronze folder
  through the file sink, whose commit log makes every micro-batch land
  exactly once.
* ``start_clean_stream`` converts and checks each row once per micro-batch
  and routes it to the clean table or to quarantine with its first failed
  rule. Each batch is a partition of both tables, so a batch replayed after a
  failure replaces its own rows.
* ``start_delivery_stream`` stores files that a sender may deliver again; the
  newest delivery of a file replaces the earlier ones, in whatever order they come.
* ``start_mart_stream`` keeps the trip cube (trips by pickup year, month,
  hour, weekend flag and vendor) as streaming state without a watermark, so
  late rows of any age still count; the state holds one row per cube key,
  which the calendar bounds. After each batch the marts are rebuilt from the
  complete cube and replace their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import cleaning, marts
from triplake.sources.tables import ensure_database, qualified
from triplake.sources.trip_files import stamp_lineage
from triplake.sources.versions import column_list, quoted

# Layout of raw trip rows as the monthly feed delivers them.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)


BATCH_BYTES = 512 << 20  # Parquet bytes of one micro-batch


def trip_stream(
    spark: SparkSession, landing_path: str, schema: T.StructType = RAW_TRIP_SCHEMA, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Raw trip rows read as a stream from the Parquet files arriving in a folder.

    A backlog is worked off in batches of about ``max_bytes_per_trigger``, so
    that what a batch sorts and caches does not grow with the backlog; give a
    large cluster larger batches. ``max_files_per_trigger`` counts files instead.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(landing_path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_bronze_stream(
    stream: DataFrame, bronze_path: str, checkpoint_path: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append arriving rows, stamped with their file's lineage, to the bronze folder.

    The source file is the rows' own ``source_file``; the ingestion year and
    month come from its name. Rows are partitioned by that year and month.
    """
    stamped = stamp_lineage(stream)
    writer = (
        stamped.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("ingestion_year", "ingestion_month")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def bronze_file_counts(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Rows landed in bronze per source file, with the file's year and month."""
    return (
        spark.read.parquet(bronze_path)
        .groupBy("source_file", "ingestion_year", "ingestion_month")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(
            "source_file",
            F.col("ingestion_year").cast("int").alias("ingestion_year"),
            F.col("ingestion_month").cast("int").alias("ingestion_month"),
            "record_count",
        )
    )


CLEAN_TABLE, REJECTED_TABLE = "streamed_trips_clean", "streamed_trips_rejected"


def _replace_batch(rows: DataFrame, table: str, batch_id: int, partition_by: list[str]) -> None:
    """Store a batch as its own part of a table; a batch that comes again replaces its rows."""
    columns = [c for c in rows.sparkSession.table(table).columns if c != "batch_id"]
    view = f"batch_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        parts = ", ".join([f"batch_id={batch_id}", *partition_by])
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({parts}) SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def start_clean_stream(
    stream: DataFrame,
    database: str,
    path: str,
    checkpoint_path: str,
    rules: cleaning.QualityRules = cleaning.DEFAULT_RULES,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append arriving clean, enriched rows to one table of ``database`` and the rest, with their first failed rule, to another.

    The tables are created with their full layout before the first batch, below
    ``path``, so they can be read even if no row was kept. Clean rows are laid out by batch and
    pickup year and month.
    """
    spark, clean, rejected = stream.sparkSession, qualified(database, CLEAN_TABLE), qualified(database, REJECTED_TABLE)
    checked = cleaning.split_by_rule(stream, rules)
    by_month = ["pickup_year", "pickup_month"]
    ensure_database(spark, database)
    layouts = ((clean, cleaning.enrich_trips(checked).drop(cleaning.REJECTION_COLUMN), CLEAN_TABLE, by_month),
               (rejected, checked.drop(cleaning.DURATION_COLUMN), REJECTED_TABLE, []))
    for table, rows, folder, keys in layouts:
        columns = column_list(rows.withColumn("batch_id", F.lit(0).cast("long")), ["batch_id", *keys])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(['batch_id', *keys])}) LOCATION '{path}/{folder}'")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            kept = batch.filter(F.col(cleaning.REJECTION_COLUMN).isNull())
            _replace_batch(cleaning.enrich_trips(kept), clean, batch_id, by_month)
            _replace_batch(batch.filter(F.col(cleaning.REJECTION_COLUMN).isNotNull()), rejected, batch_id, [])
        finally:
            batch.unpersist()

    writer = checked.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def outcome_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows per source file and outcome ('kept' or the failed rule) across both tables of the clean stream."""
    kept = spark.table(qualified(database, CLEAN_TABLE)).select("source_file", F.lit("kept").alias("outcome"))
    rejected = spark.table(qualified(database, REJECTED_TABLE)).select("source_file", F.col(cleaning.REJECTION_COLUMN).alias("outcome"))
    return kept.unionByName(rejected).groupBy("source_file", "outcome").agg(F.count(F.lit(1)).alias("record_count"))


DELIVERED_TABLE = "delivered_trips"
DELIVERED_SCHEMA = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("delivery", T.IntegerType())])


def _drop_outdated(spark: SparkSession, table: str) -> None:
    """Take partitions of earlier deliveries out of the table; reads only the list of partitions."""
    stored = [dict(part.split("=", 1) for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    newest: dict[str, int] = {}
    for p in stored:
        newest[p["source_file"]] = max(int(p["delivery"]), newest.get(p["source_file"], 0))
    outdated = [p for p in stored if int(p["delivery"]) < newest[p["source_file"]]]
    if outdated:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(
            f"PARTITION (batch_id={p['batch_id']}, source_file={quoted(unquote(p['source_file']))}, delivery={p['delivery']})" for p in outdated))


def start_delivery_stream(
    stream: DataFrame, database: str, path: str, checkpoint_path: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Store arriving rows by ``source_file`` and number of its ``delivery`` (from 1), and keep only each file's newest delivery.

    A delivery may arrive in several files and batches. One that arrives after a
    newer one changes nothing. A batch replayed after a failure replaces its own rows. Both
    deliveries are in the table for a moment while one replaces the other;
    ``newest_deliveries`` is right at any time. Folders of replaced deliveries
    stay below ``path``.
    """
    spark, table = stream.sparkSession, qualified(database, DELIVERED_TABLE)
    keys = ["batch_id", "source_file", "delivery"]
    ensure_database(spark, database)
    columns = column_list(stream.withColumn("batch_id", F.lit(0).cast("long")), keys)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION {quoted(path)}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, table, batch_id, keys[1:])
        _drop_outdated(spark, table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def newest_deliveries(spark: SparkSession, database: str, rules: cleaning.QualityRules = cleaning.DEFAULT_RULES) -> DataFrame:
    """Per source file its newest delivery with all rows, those that cleaning keeps, and their revenue (NULL without any)."""
    kept = F.col(cleaning.REJECTION_COLUMN).isNull()
    checked = cleaning.split_by_rule(spark.table(qualified(database, DELIVERED_TABLE)), rules).withColumn("revenue", F.when(kept, F.col("total_amount")))
    deliveries = checked.groupBy("source_file", "delivery").agg(
        F.count("*").alias("record_count"), F.count_if(kept).alias("kept_trips"),
        marts.exact_revenue(marts.whole_sum("revenue", marts.AMOUNT_UNITS)).alias("total_revenue"))
    newest = F.max_by(F.struct("delivery", "record_count", "kept_trips", "total_revenue"), "delivery")
    return deliveries.groupBy("source_file").agg(newest.alias("newest")).select("source_file", "newest.*")


def start_mart_stream(
    stream: DataFrame,
    outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
    checkpoint_path: str,
    rules: cleaning.QualityRules = cleaning.DEFAULT_RULES,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the trip cube of arriving rows as state and rebuild marts from it after each batch.

    ``outputs`` maps a name to (a function from the cube to a mart, the
    mart's folder). Each folder is replaced with the mart of the complete
    cube, so a replayed batch rewrites the same result.
    """
    cube = marts.trip_cube(cleaning.enrich_trips(cleaning.clean_trips(stream, rules)))

    def write_batch(batch_cube: DataFrame, batch_id: int) -> None:
        batch_cube.persist()
        try:
            for build, path in outputs.values():
                build(batch_cube).coalesce(1).write.mode("overwrite").parquet(path)
        finally:
            batch_cube.unpersist()

    writer = cube.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def streaming_monthly_mart(cube: DataFrame) -> DataFrame:
    """The monthly mart without the distinct-vendor count, for the streaming mart job."""
    return marts.monthly_mart(cube).drop("distinct_vendors")


def streaming_hourly_mart(target_month: int = 5) -> Callable[[DataFrame], DataFrame]:
    """The hourly mart of one month number, for the streaming mart job."""
    return lambda cube: marts.hourly_mart(cube, target_month)
