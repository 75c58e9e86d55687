"""Streaming versions of the yard-move jobs.

The yard-move stream is read from a landing folder of Parquet files, each
file a slice of moves in recording order. Every job checkpoints below its
output folder, so a stopped job that is started again with the same folders
resumes where it stopped and ends with the same result.

* Hourly stack activity: each batch appends its counts per stack and hour,
  which are added up on reading, so no move comes too late.
* Deduplication: each batch is compared with the moves of the same months
  that earlier batches wrote, so copies are found whatever lies between them.
* Current stack: each batch keeps, per container, its latest move, and the
  table merges batches by the same rule, so a late move never replaces a
  newer one.
* Gate events: a stream-static join of the moves with the gate-event base,
  which is built from the container, gate and class tables and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.events import EVENT_COLUMNS, gate_event_base
from quayside.schemas import ITEM_LOCATION
from quayside.session import new_run_folder, pin_utc
from quayside.sources.changelog import BATCH, ChangeLog
from quayside.sources.terminal import Terminal

MONTH = "MOVE_MONTH"
DISTINCT_MOVES = f"ITEM_KEY bigint, STACK string, EXEC_TS timestamp_ntz, {MONTH} int"


def read_moves(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The yard-move stream from Parquet files arriving in ``landing``."""
    pin_utc(spark)
    reader = spark.readStream.schema(ITEM_LOCATION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def hourly_counts(moves: DataFrame) -> DataFrame:
    """Move counts per STACK and hour of one batch."""
    hour = F.date_trunc("hour", F.col("EXEC_TS")).cast("timestamp_ntz").alias("HOUR_START")
    return moves.filter(F.col("EXEC_TS").isNotNull()).groupBy("STACK", hour).agg(F.count(F.lit(1)).alias("MOVES"))


def start_hourly_counts(moves: DataFrame, out: str, trigger_once: bool = False) -> StreamingQuery:
    """Append each batch's hourly counts to a change log below ``out``. Counts
    are added up on reading, so a move counts however late it is recorded,
    and the stream keeps no state."""
    log = ChangeLog(moves.sparkSession, f"{out}/table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(hourly_counts(batch), batch_id)

    writer = moves.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The hourly-count table: the sum of all batches' counts."""
    return ChangeLog(spark, f"{out}/table").log().groupBy("STACK", "HOUR_START").agg(F.sum("MOVES").alias("MOVES"))


def start_distinct_moves(moves: DataFrame, out: str) -> StreamingQuery:
    """Append each distinct (ITEM_KEY, STACK, EXEC_TS) once; NULLs equal NULLs.
    The log is partitioned by the month of the move (0 without a time), and a
    batch reads only the months that it has moves of."""
    log = ChangeLog(moves.sparkSession, f"{out}/table", DISTINCT_MOVES)
    columns = ["ITEM_KEY", "STACK", "EXEC_TS"]
    month = F.coalesce(F.year("EXEC_TS") * 100 + F.month("EXEC_TS"), F.lit(0))

    def sink(batch: DataFrame, batch_id: int) -> None:
        moves = batch.select(*columns, month.alias(MONTH), F.lit(False).alias("_old"))
        if batch_id:
            months = [r[0] for r in moves.select(MONTH).distinct().collect()]
            old = log.log().filter((F.col(BATCH) < batch_id) & F.col(MONTH).isin(months))
            moves = moves.unionByName(old.select(*columns, MONTH, F.lit(True).alias("_old")))
        # Grouping finds copies within the batch and in the log with one shuffle.
        seen = moves.groupBy(*columns, MONTH).agg(F.max("_old").alias("_old"))
        log.write_batch(seen.filter(~F.col("_old")).drop("_old"), batch_id, (MONTH,))

    return moves.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint").start()


def read_distinct_moves(spark: SparkSession, out: str) -> DataFrame:
    return ChangeLog(spark, f"{out}/table", DISTINCT_MOVES).log().drop(BATCH, MONTH)


def latest_move(moves: DataFrame) -> DataFrame:
    """Per ITEM_KEY the move with the latest EXEC_TS (ties: smallest STACK),
    among moves with a stack and a time. Works on a batch or a log."""
    kept = moves.filter(F.col("STACK").isNotNull() & F.col("EXEC_TS").isNotNull())
    # Later time first, then smaller stack: negate the time, keep the stack.
    order = F.struct(
        (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("EXEC_TS"))).alias("_t"),
        F.col("STACK").alias("_s"),
        F.col("EXEC_TS").alias("_ts"),
    )
    best = kept.groupBy("ITEM_KEY").agg(F.min(order).alias("_b"))
    return best.select("ITEM_KEY", F.col("_b._s").alias("STACK"), F.col("_b._ts").alias("EXEC_TS"))


def start_current_stack(moves: DataFrame, out: str) -> StreamingQuery:
    """Upsert each batch's latest move per container into the current-stack
    change log."""
    log = ChangeLog(moves.sparkSession, f"{out}/table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(latest_move(batch), batch_id)

    return (
        moves.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint").start()
    )


def read_current_stack(spark: SparkSession, out: str) -> DataFrame:
    """The current-stack table: batches merged by the latest-move rule, so a
    late batch never overrides a newer move."""
    return latest_move(ChangeLog(spark, f"{out}/table").log().drop(BATCH))


def stream_gate_events(moves: DataFrame, t: Terminal) -> DataFrame:
    """Gate events of each streamed move: the move joined with the static
    gate-event base (followed items x class records x gate moves). The base is
    written first, so that batches read it instead of joining it anew."""
    spark, base = moves.sparkSession, gate_event_base(t)
    path = f"{new_run_folder(spark, 'gate_event_base')}/table"
    base.write.parquet(path)
    base = spark.read.schema(base.schema).parquet(path)
    return moves.select("ITEM_KEY", "STACK").join(base, "ITEM_KEY").select(*EVENT_COLUMNS)


def start_gate_events(moves: DataFrame, t: Terminal, out: str) -> StreamingQuery:
    """Append streamed gate events to stg_events, exactly once."""
    return (
        stream_gate_events(moves, t).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .start(f"{out}/table")
    )


def read_gate_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/table").select(*EVENT_COLUMNS)
