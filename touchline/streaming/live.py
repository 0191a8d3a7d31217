"""Live scoring of the JSON feed with Structured Streaming.

Counts are additive: each micro-batch counts its own lines and adds the counts to a table that merges
them by key when it is read (``touchline.sinks.merge_log``).  So every line counts exactly once,
however late its file lands, a trigger's work follows its own lines, and no state is kept for
windows or matches that may never see another event.  Rejected feed lines go to a side table
through a second query with its own checkpoint.

Scoring batches are 2-second slices of arrival time, aligned to the epoch, so the result does not
depend on how the source is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline import schemas
from touchline.operators.counters import ALL_COUNTERS, counter_aggregates
from touchline.operators.metrics import AS_WRITTEN, CORRECTED
from touchline.operators.roster import first_entries
from touchline.operators.scoring import normalised_contribution, with_scores
from touchline.sinks.merge_log import MergeLog
from touchline.sinks.tables import is_folder, path_exists
from touchline.sources import feed

BATCH_TRIGGER = "2 seconds"
_METRICS = ("pass_accuracy", "duel_effectiveness", "shot_effectiveness", "free_kick_effectiveness")


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed lines (seq, arrived_at, value) from Parquet files landing in a folder."""
    reader = spark.readStream.schema(schemas.FEED_LINE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def table_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a feed table that is either one Parquet file or a folder of part files.

    Spark streams folders only, so a single file is picked from its parent folder by name.
    A missing table is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"there is no feed table at {path}")
    if is_folder(spark, path):
        return feed_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    return feed_stream(spark, folder, name, max_files_per_trigger)


def socket_feed_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream feed lines from a TCP text source, stamped on arrival.

    The socket source cannot replay, so a restart may lose lines in flight;
    prefer a file or message-queue source in production.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return raw.select(
        F.monotonically_increasing_id().alias("seq"),
        F.current_timestamp().alias("arrived_at"),
        F.col("value"),
    )


@dataclass
class Outputs:
    """Where a live job keeps its results, rejects and checkpoints."""

    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def rosters(self) -> str:
        return f"{self.root}/rosters"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def start_rejects(lines: DataFrame, out: Outputs, trigger: str = BATCH_TRIGGER) -> StreamingQuery:
    """Append rejected lines (seq, arrived_at, reason, length) to a side table."""
    rejected = feed.rejects(feed.classify(lines))
    return (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", out.checkpoint("rejects"))
        .outputMode("append")
        .trigger(processingTime=trigger)
        .start(out.rejects)
    )


def _preview(df: DataFrame, order: list[str], rows: int) -> None:
    """Print the first ``rows`` rows of every arrival batch in ``df``, batch by batch."""
    if rows <= 0:
        return
    place = F.row_number().over(Window.partitionBy("batch_start").orderBy(*order))
    shown = df.withColumn("place", place).where(F.col("place") <= rows).drop("place").orderBy(*order)
    batch = None
    for row in shown.toLocalIterator():
        if row["batch_start"] != batch:
            batch = row["batch_start"]
            print(f"Batch {batch:%Y-%m-%d %H:%M:%S}")
        print("  " + "  ".join(f"{name}={value}" for name, value in row.asDict().items() if name != "batch_start"))


def _counts(path: str, keys: list[str]) -> MergeLog:
    return MergeLog(path, keys, [F.sum(name).alias(name) for name in ALL_COUNTERS])


def _start(rows: DataFrame, out: Outputs, trigger: str, merge: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (
        rows.writeStream.option("checkpointLocation", out.checkpoint("scores"))
        .trigger(processingTime=trigger)
        .foreachBatch(merge)
        .start()
    )


# --- job 1: scores per 2-second arrival batch ------------------------------------

BATCH_KEY = ["batch_start", "player_id"]


def start_batch_scores(
    lines: DataFrame,
    out: Outputs,
    preset: str = CORRECTED,
    trigger: str = BATCH_TRIGGER,
    batch_seconds: int = 2,
    preview_rows: int = 10,
) -> StreamingQuery:
    """Count each player's events per arrival batch; ``batch_scores`` reads the scores.

    as_written routes events by the 12-key rule.  Each trigger prints the scores of its own lines.
    """
    classified = feed.classify(lines)
    events = feed.events_as_written(classified) if preset == AS_WRITTEN else feed.events(classified)
    events = feed.with_batch(events.where(F.col("player_id").isNotNull()), batch_seconds)
    metrics = _METRICS if preset == CORRECTED else _METRICS[:3]

    def add(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*BATCH_KEY).agg(*counter_aggregates()).persist()
        _counts(out.results, BATCH_KEY).append(counted, batch_id)
        _preview(with_scores(counted, preset).select(*BATCH_KEY, *metrics, "contribution"), BATCH_KEY, preview_rows)
        counted.unpersist()

    return _start(events, out, trigger, add)


def batch_scores(spark: SparkSession, out: Outputs, preset: str = CORRECTED) -> DataFrame | None:
    """Counters and scores per (batch_start, player_id), or None before the first batch.

    corrected: metrics are null on a zero denominator.  as_written: first-tag duels, three metrics
    over four, and only players with a pass, a duel and an on-target shot.
    """
    counted = _counts(out.results, BATCH_KEY).read(spark)
    return None if counted is None else with_scores(counted, preset)


# --- job 2: normalised contribution and performance per batch ---------------------

PLAYER_BATCH_KEY = ["batch_start", "match_id", "player_id"]


def _first_records(out: Outputs) -> MergeLog:
    first = F.min_by("record", F.struct("record.arrived_at", "record.seq")).alias("record")
    return MergeLog(out.rosters, ["match_id"], [first])


def start_normalised_performance(
    lines: DataFrame, out: Outputs, trigger: str = BATCH_TRIGGER, batch_seconds: int = 2, preview_rows: int = 10
) -> StreamingQuery:
    """Count events per arrival batch, match and player, and keep each match's first record.

    Each trigger adds the rosters of its match records before its counts, reads neither of
    them back, and prints the scores of its own lines.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records = feed.matches(batch).where(F.col("match_id").isNotNull())
        record = F.struct("arrived_at", "seq", "teams_data").alias("record")
        first = F.min_by("record", F.struct("record.arrived_at", "record.seq")).alias("record")
        _first_records(out).append(records.select("match_id", record).groupBy("match_id").agg(first), batch_id)
        events = feed.events(batch).where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
        counted = feed.with_batch(events, batch_seconds).groupBy(*PLAYER_BATCH_KEY).agg(*counter_aggregates()).persist()
        _counts(out.results, PLAYER_BATCH_KEY).append(counted, batch_id)
        scored = with_scores(counted).select(*PLAYER_BATCH_KEY, "contribution", "fouls", "own_goals", "performance")
        _preview(scored, PLAYER_BATCH_KEY, preview_rows)
        counted.unpersist()
        batch.unpersist()

    return _start(feed.classify(lines).where(F.col("kind") != F.lit(feed.REJECT)), out, trigger, add)


def normalised_performance(spark: SparkSession, out: Outputs, batch_seconds: int = 2) -> DataFrame | None:
    """Contribution, factor and performance per (batch_start, match_id, player_id).

    The factor is that of the player's first entry on the match's first record, from the arrival
    batch of that record on.  None before the first batch.
    """
    counted = _counts(out.results, PLAYER_BATCH_KEY).read(spark)
    records = _first_records(out).read(spark)
    if counted is None or records is None:
        return None
    sheets = feed.with_batch(records.select("match_id", "record.*"), batch_seconds)
    entries = first_entries(sheets).select("match_id", "player_id", F.col("factor").alias("sheet_factor"))
    entries = entries.join(sheets.select("match_id", F.col("batch_start").alias("since")), "match_id")
    factor = F.when(F.col("since") <= F.col("batch_start"), F.col("sheet_factor"))
    return (
        with_scores(counted)
        .join(entries, ["match_id", "player_id"], "left")
        .withColumn("factor", factor)
        .withColumn("normalised_contribution", normalised_contribution())
    )


# --- running scorecard per match -------------------------------------------------

MATCH_KEY = ["match_id", "player_id"]


def start_match_scores(lines: DataFrame, out: Outputs, trigger: str = BATCH_TRIGGER) -> StreamingQuery:
    """Count each player's events per match as lines arrive; ``match_scores`` reads the scorecard."""
    events = feed.events(feed.classify(lines)).where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        _counts(out.results, MATCH_KEY).append(batch.groupBy(*MATCH_KEY).agg(*counter_aggregates()), batch_id)

    return _start(events, out, trigger, add)


def match_scores(spark: SparkSession, out: Outputs) -> DataFrame | None:
    """Counters and scores per (match_id, player_id), or None before the first batch."""
    counted = _counts(out.results, MATCH_KEY).read(spark)
    return None if counted is None else with_scores(counted)


# --- scores per event-time window -------------------------------------------------

WINDOW_KEY = ["window_start", "window_end", "player_id"]


def start_window_scores(
    lines: DataFrame, out: Outputs, width: str = "15 minutes", trigger: str = BATCH_TRIGGER
) -> StreamingQuery:
    """Count each player's events per tumbling window of event time (epoch aligned, UTC).

    A late event adds to its window like any other, so there is no watermark to wait for and no
    window state to free.
    """
    events = feed.events(feed.classify(lines)).where(F.col("ts").isNotNull() & F.col("player_id").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        window = F.window("ts", width)
        rows = batch.withColumn("w", window).select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
        _counts(out.results, WINDOW_KEY).append(rows.groupBy(*WINDOW_KEY).agg(*counter_aggregates()), batch_id)

    return _start(events, out, trigger, add)


def window_scores(spark: SparkSession, out: Outputs) -> DataFrame | None:
    """Counters and scores per window and player, or None before the first batch."""
    counted = _counts(out.results, WINDOW_KEY).read(spark)
    return None if counted is None else with_scores(counted)
