"""Streaming jobs over arriving files.

Every job takes a source folder that files arrive in, an output folder and a
checkpoint folder, and returns the started :class:`StreamingQuery`. Progress
(which files were read) and aggregation state live in the checkpoint, so a
stopped job restarted with the same checkpoint resumes where it left off.
Output is written through :mod:`factorframe.streaming.upsert`, so a replayed
micro-batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorframe.functions.vectors import dot_or_zero
from factorframe.sources.rating_text import parse_rating_lines
from factorframe.streaming.upsert import batch_writer

RATINGS_SCHEMA = ("viewer_id bigint, title_id bigint, rating int, rated_at timestamp, "
                  "ingested_at timestamp, source string")
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then release its checkpoint."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def ratings_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Rating events arriving as Parquet files."""
    r = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def ingest_rating_lines(spark: SparkSession, source: str, table: str, quarantine: str,
                        checkpoint: str, text_files: bool = False, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Validate arriving rating lines and append the good ones to a ratings table.

    The source holds either Parquet files of ``file_name, line_no, line`` rows
    or, with ``text_files``, the raw text drops themselves (a file is always
    read whole by one micro-batch, so its lines are numbered within the
    batch). Bad lines go to ``quarantine`` with the reason; they never stop
    the stream. A line key that repeats within a micro-batch is kept once.
    """
    r = spark.readStream
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if text_files:
        stream = r.text(source).select(
            F.col("value"), F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"))
    else:
        stream = r.schema(LINES_SCHEMA).parquet(source)
    out, bad_out = batch_writer(table), batch_writer(quarantine)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = batch
        if text_files:
            lines = _number_batch_lines(batch)
        good, bad = parse_rating_lines(lines.dropDuplicates(["file_name", "line_no"]))
        out(good, batch_id)
        bad_out(bad, batch_id)

    return _start(stream, sink, checkpoint, "append", available_now, None)


def _number_batch_lines(batch: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    within = Window.partitionBy("_path", "_start").orderBy("_pos")
    numbered = (batch.withColumn("_pos", F.monotonically_increasing_id())
                .withColumn("k", F.row_number().over(within)))
    sizes = numbered.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_path", "_start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("off"))
    return (numbered.join(offsets, ["_path", "_start"])
            .select(F.col("_path").alias("file_name"), (F.col("off") + F.col("k")).alias("line_no"),
                    F.col("value").alias("line")))


def current_ratings_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest rating of every viewer and title as events arrive, in any order.

    The streaming aggregation's state holds, per pair, the winning row (latest
    ``rated_at``, then ``ingested_at``, then rating) and the row count; each
    micro-batch upserts the pairs it changed.
    """
    rows = ratings_stream(spark, source, max_files).where(F.col("rating").isNotNull())
    rank = F.struct("rated_at", "ingested_at", "rating")
    agg = (rows.groupBy("viewer_id", "title_id")
           .agg(F.max_by(F.struct("rating", "rated_at", "ingested_at"), rank).alias("w"),
                F.count(F.lit(1)).alias("n_rows"))
           .select("viewer_id", "title_id", "w.rating", "w.rated_at", "w.ingested_at", "n_rows"))
    return _start(agg, batch_writer(table), checkpoint, "update", available_now, None)


def degrees_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-row and per-column observation counts current as ratings arrive."""
    rows = ratings_stream(spark, source, max_files).where(F.col("rating").isNotNull())
    ids = rows.select(F.explode(F.array(
        F.struct(F.lit("row").alias("side"), (F.col("viewer_id") - 1).alias("id")),
        F.struct(F.lit("col").alias("side"), (F.col("title_id") - 1).alias("id")))).alias("s"))
    agg = ids.groupBy(F.col("s.side").alias("side"), F.col("s.id").alias("id")).agg(
        F.count(F.lit(1)).alias("degree"))
    return _start(agg, batch_writer(table), checkpoint, "update", available_now, None)


def loss_monitor_stream(spark: SparkSession, source: str, W: DataFrame, H: DataFrame, table: str,
                        checkpoint: str, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Error of a fixed model on arriving ratings per UTC day of arrival.

    Each event is joined to the model's vectors (a stream-static join) and
    its squared error added to the day of its ``ingested_at``; late events
    count on the day they arrived.
    """
    rows = ratings_stream(spark, source, max_files).where(F.col("rating").isNotNull())
    w = W.select(F.col("id").alias("_r"), F.col("factors").alias("_w"))
    h = H.select(F.col("id").alias("_c"), F.col("factors").alias("_h"))
    scored = (rows.withColumn("_r", F.col("viewer_id") - 1).withColumn("_c", F.col("title_id") - 1)
              .join(w, "_r", "left").join(h, "_c", "left")
              .withColumn("err", F.col("rating") - dot_or_zero(F.col("_w"), F.col("_h"))))
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    agg = (scored.groupBy(day.alias("day"))
           .agg(F.count(F.lit(1)).alias("n_entries"),
                F.sum(F.col("err") * F.col("err")).alias("nzsl"))
           .withColumn("rmse", F.sqrt(F.col("nzsl") / F.col("n_entries"))))
    return _start(agg, batch_writer(table), checkpoint, "update", available_now, None)


def incremental_fit_stream(spark: SparkSession, source: str, start: DataFrame, model_path: str,
                           checkpoint: str, cfg, order_cols=("ingested_at", "rated_at"),
                           max_files: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Apply one blocked SGD pass per arriving micro-batch to a saved model.

    Batch ``N`` starts from the newest model version before ``N`` (or from
    ``start``) and writes version ``N`` under ``model_path``; the step counter
    continues from the number of observations already trained on, so a long
    stream keeps decaying its steps. Degrees in the regularizer are those of
    the batch. A replayed batch recomputes the same version from the same
    inputs.
    """
    from factorframe.operators.training import factorize
    from factorframe.sources.tables import observations

    rows = ratings_stream(spark, source, max_files)
    base = model_path.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev, seen = start, 0
        try:
            meta = spark.read.parquet(f"{base}/meta").where(F.col("batch_id") < batch_id)
            last = meta.orderBy(F.col("batch_id").desc()).first()
        except AnalysisException as error:
            # No version exists before the first batch; any other failure must not reset the model.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last is not None:
            prev = spark.read.parquet(f"{base}/factors/batch_id={last['batch_id']}")
            seen = int(last["n_seen"])
        obs = observations(batch, *order_cols)
        n = obs.count()
        factors = prev
        if n:
            factors = factorize(spark, obs, cfg, start=prev, order_cols=list(order_cols),
                                step_offset=seen).factors
        factors.select("side", "id", "factors").write.mode("overwrite").parquet(
            f"{base}/factors/batch_id={batch_id}")
        spark.createDataFrame([(seen + n,)], "n_seen long").write.mode("overwrite").parquet(
            f"{base}/meta/batch_id={batch_id}")

    return _start(rows, sink, checkpoint, "append", available_now, None)


def latest_model(spark: SparkSession, model_path: str) -> DataFrame:
    """The newest model version written by :func:`incremental_fit_stream`."""
    base = model_path.rstrip("/")
    last = spark.read.parquet(f"{base}/meta").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{base}/factors/batch_id={last}")
