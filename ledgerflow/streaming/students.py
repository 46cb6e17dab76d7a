"""Streaming jobs over the student feed.

Each job reads the feed as a stream (Kafka, or message files standing in
for it), parses messages with the same column expressions as the batch
reports and writes through a checkpointed sink. Stateful jobs keep their
state in the checkpoint, so a restart continues where the last run stopped.
Aggregates are written in update mode to an append-only change table; the
current value of a key is its row from the latest batch, which makes
replayed batches harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.records import classify_messages, echo_lines, parse_students
from ledgerflow.operators.versions import latest_by_key
from ledgerflow.session import run_database, run_folder
from ledgerflow.sinks import jdbc as jdbc_sink
from ledgerflow.sinks.buckets import merge_rows, merged_table

RECORD_END = "\x1e"  # the ASCII record separator
PARSED_KEYS = ("topic", "partition", "offset", "timestamp")


def start(writer, trigger: str | None, checkpoint: str) -> StreamingQuery:
    """Start with a processing-time trigger (e.g. '5 seconds') or, with None, run to the end of the input."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery, bounded: bool) -> StreamingQuery:
    """Wait for a run-to-end query to finish; return a running one at once."""
    if bounded:
        query.awaitTermination()
    return query


def good_students(messages: DataFrame) -> DataFrame:
    """Good messages as typed rows with their message coordinates and time."""
    return parse_students(messages, keep=PARSED_KEYS)


def parse_stream(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                 trigger: str | None = "5 seconds") -> StreamingQuery:
    """The stateless student parse as a running stream into a Parquet folder (exactly-once file sink)."""
    parsed = parse_students(messages)
    writer = parsed.writeStream.format("parquet").option("path", output).outputMode("append")
    return run(start(writer, trigger, checkpoint), trigger is None)


def batch_sink(spark: SparkSession, messages: DataFrame, writer_fn: Callable[[DataFrame, int], None],
               checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Hand each micro-batch of parsed student rows to an ordinary batch writer.

    The checkpoint records a batch only after ``writer_fn`` returns, so a
    failed writer makes the batch run again (at-least-once).
    """
    parsed = parse_students(messages)
    writer = parsed.writeStream.foreachBatch(writer_fn)
    return run(start(writer, trigger, checkpoint), trigger is None)


def parquet_batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A batch writer storing each batch, tagged with its id, in its own folder (a replay overwrites it)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id}")
    return write


def echo_stream(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                trigger: str | None = "5 seconds", fmt: str = "text", line_end: str = "\n") -> StreamingQuery:
    """Write '(id,name,gender,age)' for each message with four tokens to text files.

    A token may hold a line break; another ``line_end`` then keeps the lines
    apart for a reader. ``fmt='console'`` prints each batch instead.
    """
    lines = echo_lines(messages.where(F.col("value").isNotNull()))
    writer = lines.writeStream.format(fmt).outputMode("append")
    if fmt != "console":
        writer = writer.option("path", output).option("lineSep", line_end)
    return run(start(writer, trigger, checkpoint), trigger is None)


def raw_stream(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
               trigger: str | None = "5 seconds") -> StreamingQuery:
    """Deliver the subscribed raw messages unchanged to a Parquet folder."""
    writer = messages.writeStream.format("parquet").option("path", output).outputMode("append")
    return run(start(writer, trigger, checkpoint), trigger is None)


# Loading into the database ------------------------------------------------

def set_bad_aside(classified: DataFrame, quarantine_path: str | None) -> None:
    """Add a batch's bad messages to the quarantine; without one, a bad message stops the stream.

    A batch that runs again adds its bad messages again, at the same topic, partition and offset.
    """
    bad = classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("text").alias("value"), "reason")
    if quarantine_path:
        bad.write.mode("append").parquet(quarantine_path)
    elif (first := bad.drop("value").first()) is not None:
        raise ValueError(f"bad student message {first['topic']}/{first['partition']}/{first['offset']}: {first['reason']}")


@contextmanager
def classified_batch(batch: DataFrame, quarantine_path: str | None) -> Iterator[DataFrame]:
    """The good messages of a batch, parsed once for all its writes, after its bad ones were set aside."""
    classified = classify_messages(batch).persist()
    try:
        set_bad_aside(classified, quarantine_path)
        yield classified.where(F.col("reason").isNull())
    finally:
        classified.unpersist()


def database_writer(url: str, table: str, properties: dict | None = None, echo_path: str | None = None,
                    quarantine_path: str | None = None, batch_size: int = 1000,
                    max_connections: int = 8) -> Callable[[DataFrame, int], None]:
    """Per batch: quarantine bad messages, echo tokens, append good rows with batched INSERTs.

    Without a quarantine, a batch holding a bad message stops the stream,
    naming the message, before anything of that batch is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with classified_batch(batch, quarantine_path) as good:
            if echo_path:
                echo_lines(batch.where(F.col("value").isNotNull())).write.mode("overwrite").text(
                    f"{echo_path}/batch={batch_id}")
            jdbc_sink.jdbc_append(good.select("id", "name", "gender", "age"), url, table, properties, batch_size,
                                  max_connections)
    return write


def student_stream_load(spark: SparkSession, messages: DataFrame, url: str, table: str, checkpoint: str,
                        properties: dict | None = None, echo_path: str | None = None,
                        quarantine_path: str | None = None, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Feed → typed rows → database table, every ``trigger`` until stopped (at-least-once).

    Bad messages go to ``quarantine_path``; without one, the first of them stops the stream.
    """
    writer = messages.writeStream.foreachBatch(
        database_writer(url, table, properties, echo_path, quarantine_path))
    return run(start(writer, trigger, checkpoint), trigger is None)


def replay_safe_writer(url: str, table: str, properties: dict | None = None,
                       quarantine_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """Per batch: stage the good rows, then insert those whose message isn't stored yet, in one statement.

    A message is known by its topic, partition and offset, which are stored with
    its row. So replays, restarts and even a new checkpoint, which numbers its
    batches from the start, write every message once. Bad messages are handled as in ``database_writer``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = ["msg_topic", "msg_partition", "msg_offset", "id", "name", "gender", "age"]
        quote, staged = jdbc_sink.identifier_quote(spark, url), jdbc_sink.staging_name(table)
        names = [f"{quote}{c}{quote}" for c in columns]
        same = " AND ".join(f"t.{c} = s.{c}" for c in names[:3])
        try:
            with classified_batch(batch, quarantine_path) as good:
                good = good.select("topic", "partition", "offset", "id", "name", "gender", "age").toDF(*columns)
                jdbc_sink.stage(good.dropDuplicates(columns[:3]), url, staged, properties,
                                column_types="msg_topic VARCHAR(255)")
            jdbc_sink.execute(spark, url, [
                f"INSERT INTO {table} ({', '.join(names)}) SELECT {', '.join(f's.{c}' for c in names)} FROM {staged} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {same})"], properties)
        finally:
            jdbc_sink.drop_staged(spark, url, staged, properties)
    return write


def upsert_writer(url: str, table: str, versions_table: str, properties: dict | None = None,
                  quarantine_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """Per batch: the latest message per id is merged into the table in one transaction.

    Latest means greatest (timestamp, offset, topic, partition); the stored
    versions make the result independent of batch order. Bad messages are handled as in ``database_writer``.
    """
    order = ["msg_time", "msg_offset", "msg_topic", "msg_partition"]

    def write(batch: DataFrame, batch_id: int) -> None:
        with classified_batch(batch, quarantine_path) as good:
            good = good.select(
                "id", "name", "gender", "age", F.col("timestamp").alias("msg_time"),
                F.col("offset").alias("msg_offset"), F.col("topic").alias("msg_topic"),
                F.col("partition").alias("msg_partition"))
            winners = latest_by_key(good, ["id"], order, ["name", "gender", "age", *order])
            jdbc_sink.upsert_latest(batch.sparkSession, winners, url, table, versions_table, "id",
                                    ["name", "gender", "age"],
                                    [("msg_time", "TIMESTAMP"), ("msg_offset", "BIGINT"),
                                     ("msg_topic", "VARCHAR(255)"), ("msg_partition", "INT")], properties)
    return write


# Stateful aggregates --------------------------------------------------------

def update_writer(target: str) -> Callable[[DataFrame, int], None]:
    """Store each batch's rows in their own folder, tagged with the batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id}")
    return write


def current_writer(table: str, keys: list[str], database: str | None = None) -> Callable[[DataFrame, int], None]:
    """Put each batch's updated aggregate rows in the place of their keys' earlier ones.

    The table has one row per key, and a batch rewrites only the parts that hold its keys, so
    neither a batch nor a read gets slower with the number of batches. A batch that runs again changes nothing.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        values = [c for c in df.columns if c not in keys]

        def latest(rows: DataFrame) -> DataFrame:
            return latest_by_key(rows, keys, ["_batch"], [*values, "_batch"])
        merge_rows(df.sparkSession, df.withColumn("_batch", F.lit(batch_id).cast("bigint")), table, keys, latest, database)
    return write


def current_values(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The current row of every key of a table kept by ``current_writer``."""
    return merged_table(spark, table, database).drop("_batch")


def aggregate_stream(aggregated: DataFrame, writer_fn: Callable[[DataFrame, int], None], checkpoint: str,
                     trigger: str | None = "5 seconds", mode: str = "update") -> StreamingQuery:
    """Hand a streaming aggregate's updated rows to ``writer_fn``, batch by batch."""
    writer = aggregated.writeStream.outputMode(mode).foreachBatch(writer_fn)
    return run(start(writer, trigger, checkpoint), trigger is None)


def final_values(spark: SparkSession, aggregated: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Run a streaming aggregate to the end of its input, kept in a table of a new database, and return the table."""
    database = run_database(spark)
    aggregate_stream(aggregated, current_writer(name, keys, database), run_folder(spark, f"{name}-checkpoint"), trigger=None)
    return current_values(spark, name, database)


def gender_counts(messages: DataFrame) -> DataFrame:
    """Running count of good messages per gender token (state: one counter per gender)."""
    return good_students(messages).groupBy("gender").agg(F.count("*").alias("messages"))


def first_message_per_id(messages: DataFrame) -> DataFrame:
    """Per id, its earliest message (timestamp, then topic, partition, offset); state: one row per id."""
    earliest = F.min(F.struct("timestamp", "topic", "partition", "offset", "name", "gender", "age"))
    return good_students(messages).groupBy("id").agg(earliest.alias("_first"))


def window_id_counts(messages: DataFrame, minutes: int = 10) -> DataFrame:
    """Messages per (10-minute window, id); windows are tumbling and aligned to the hour."""
    win = F.window("timestamp", f"{minutes} minutes")
    return good_students(messages).groupBy(win.alias("w"), "id").agg(F.count("*").alias("messages"))


def windows_from_id_counts(current: DataFrame) -> DataFrame:
    """Per window: messages and distinct ids from the (window, id) counts."""
    return current.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.sum("messages").alias("messages"), F.count("*").alias("students"))


def daily_distinct(messages: DataFrame) -> DataFrame:
    """Per message date: exact message count and a HyperLogLog sketch of ids (bounded state)."""
    return good_students(messages).groupBy(F.to_date("timestamp").alias("msg_date")).agg(
        F.count("*").alias("messages"), F.hll_sketch_agg("id", 12).alias("ids_sketch"))


def watermarked_window_counts(messages: DataFrame, minutes: int = 10, delay: str = "10 minutes") -> DataFrame:
    """Window counts emitted once the watermark passes a window's end; later messages are dropped."""
    good = good_students(messages).withWatermark("timestamp", delay)
    agg = good.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w")).agg(
        F.count("*").alias("messages"), F.approx_count_distinct("id").alias("students"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "students")



# Jobs over the stored feed table, run to the end of the input -------------

def feed_stream(spark: SparkSession, base: str, topics: str | None = None) -> DataFrame:
    """The stored message table read as a stream, optionally limited to topics."""
    from ledgerflow.sources.extracts import exact_glob, table_path
    from ledgerflow.sources.topics import message_files
    return message_files(spark, exact_glob(table_path(base, "student_messages")), topics)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_microbatch(spark: SparkSession, base: str) -> DataFrame:
    """Student parse as a stream; the union of all batch outputs."""
    from ledgerflow.schemas import STUDENT_TOPICS
    out, chk = _folders(spark, "stream-microbatch")
    parse_stream(spark, feed_stream(spark, base, STUDENT_TOPICS), out, chk, trigger=None)
    return spark.read.parquet(out)


def stream_batch_sink(spark: SparkSession, base: str) -> DataFrame:
    """Each micro-batch written by a batch writer, rows tagged with their batch id."""
    from ledgerflow.schemas import STUDENT_TOPICS
    out, chk = _folders(spark, "stream-batch-sink")
    batch_sink(spark, feed_stream(spark, base, STUDENT_TOPICS), parquet_batch_writer(out), chk, trigger=None)
    return spark.read.parquet(out).select("batch_id", "topic", "partition", "offset", "id", "name", "gender", "age")


def stream_echo(spark: SparkSession, base: str) -> DataFrame:
    """Echo lines of the feed written by a text sink."""
    from ledgerflow.schemas import STUDENT_TOPICS
    out, chk = _folders(spark, "stream-echo")
    echo_stream(spark, feed_stream(spark, base, STUDENT_TOPICS), out, chk, trigger=None, line_end=RECORD_END)
    return spark.read.option("lineSep", RECORD_END).text(out).withColumnRenamed("value", "line")


def topic_source(spark: SparkSession, base: str) -> DataFrame:
    """Raw messages of the subscribed topics, delivered unchanged."""
    from ledgerflow.schemas import STUDENT_TOPICS
    out, chk = _folders(spark, "topic-source")
    raw_stream(spark, feed_stream(spark, base, STUDENT_TOPICS), out, chk, trigger=None)
    return spark.read.parquet(out)


def student_stream_gender_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of good messages per gender, kept as streaming state."""
    from ledgerflow.schemas import STUDENT_TOPICS
    return final_values(spark, gender_counts(feed_stream(spark, base, STUDENT_TOPICS)), "gender_counts", ["gender"])


def student_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each student id once, at its earliest message, with seen ids kept as state."""
    from ledgerflow.schemas import STUDENT_TOPICS
    current = final_values(spark, first_message_per_id(feed_stream(spark, base, STUDENT_TOPICS)), "stream_dedup", ["id"])
    return current.select("id", "_first.name", "_first.gender", "_first.age",
                          F.col("_first.timestamp").alias("first_seen"))


def student_stream_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages and distinct ids per 10-minute window, late messages included."""
    from ledgerflow.schemas import STUDENT_TOPICS
    current = final_values(spark, window_id_counts(feed_stream(spark, base, STUDENT_TOPICS)), "window_counts", ["w", "id"])
    return windows_from_id_counts(current)


def student_stream_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    """Messages and estimated distinct ids per day, with sketches as state."""
    from ledgerflow.schemas import STUDENT_TOPICS
    current = final_values(spark, daily_distinct(feed_stream(spark, base, STUDENT_TOPICS)), "distinct_approx", ["msg_date"])
    return current.select("msg_date", "messages", F.hll_sketch_estimate("ids_sketch").alias("students"))


def closed_windows(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Run a message stream to its end and return the windows that its watermark closed."""
    out, chk = _folders(spark, "window-watermark")
    aggregate_stream(watermarked_window_counts(messages), update_writer(out), chk, trigger=None, mode="append")
    return spark.read.parquet(out).drop("_batch", "batch")


def student_stream_window_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Windows of the stored feed closed by a 10-minute watermark; messages later than that are dropped."""
    from ledgerflow.schemas import STUDENT_TOPICS
    return closed_windows(spark, feed_stream(spark, base, STUDENT_TOPICS))


def _duck_sql() -> str:
    from ledgerflow.plans.students import CLASSIFIED_MESSAGES_SQL
    return CLASSIFIED_MESSAGES_SQL


# DuckDB statements for the final results of the stream jobs above.
STREAM_MICROBATCH_SQL = _duck_sql() + """
SELECT topic, "partition", "offset", id, name, gender, age FROM good
"""

TOPIC_SOURCE_SQL = """
SELECT * FROM student_messages WHERE topic IN ('student-feed', 'student-feed-retry')
"""

STREAM_ECHO_SQL = _duck_sql() + """
SELECT '(' || tok[1] || ',' || tok[2] || ',' || tok[3] || ',' || tok[4] || ')' AS line
FROM classified WHERE text IS NOT NULL AND len(tok) >= 4
"""

GENDER_COUNTS_SQL = _duck_sql() + """
SELECT gender, count(*) AS messages FROM good GROUP BY gender
"""

STREAM_DEDUP_SQL = _duck_sql() + """
SELECT id, name, gender, age, "timestamp" AS first_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset") AS rn
    FROM good) WHERE rn = 1
"""

WINDOW_COUNTS_SQL = _duck_sql() + """
SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp") + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages, count(DISTINCT id) AS students
FROM good GROUP BY 1, 2
"""
