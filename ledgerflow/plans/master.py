"""The student master table: one current record per student, from the message feed and the change log together.

Every merged event leaves a row for its student, deletions too. A message from before a deletion that
arrives after it therefore loses against the deletion and doesn't bring the student back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.records import parse_students
from ledgerflow.operators.versions import latest_by_key
from ledgerflow.plans.students import CLASSIFIED_MESSAGES_SQL, feed, normalised_changes
from ledgerflow.session import run_database
from ledgerflow.sinks.buckets import merge_rows
from ledgerflow.sources.extracts import read_table

MASTER_TABLE = "student_master"
# The later event wins: by time, a change before a message, then by the order within its source.
EVENT_ORDER = ["as_of", "from_change", "change_id", "offset", "topic", "partition"]
EVENT = "id bigint, name string, gender string, age bigint, deleted boolean, as_of timestamp, from_change boolean, " \
        "change_id bigint, offset bigint, topic string, partition int"


def _events(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``EVENT``; those it lacks are null."""
    fields = [column.split() for column in EVENT.split(", ")]
    return rows.select(*[(F.col(f"`{name}`") if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def message_events(good: DataFrame) -> DataFrame:
    """Parsed student messages with their coordinates and ``timestamp`` as events."""
    return _events(good.withColumns({"as_of": F.col("timestamp"), "deleted": F.lit(False), "from_change": F.lit(False)}))


def change_events(changes: DataFrame) -> DataFrame:
    """Accepted changes as events."""
    accepted = normalised_changes(changes).where("accepted")
    return _events(accepted.withColumns({"as_of": F.col("changed_at"), "deleted": F.col("op") == "D", "from_change": F.lit(True)}))


def merge_events(spark: SparkSession, events: DataFrame, database: str, table: str = MASTER_TABLE) -> DataFrame:
    """Merge events into the stored master table and return the current students.

    Events may come in any order and number of batches, and again. Only the parts of the table that hold
    their students are rewritten.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, ["id"], EVENT_ORDER, rows.columns)
    return current_students(merge_rows(spark, events, table, ["id"], latest, database))


def current_students(master: DataFrame) -> DataFrame:
    """Students that aren't deleted, with the time and the source of their last event."""
    return master.where("not deleted").select(
        "id", "name", "gender", "age", "as_of", F.when(F.col("from_change"), "change").otherwise("message").alias("source"))


def student_master(spark: SparkSession, base: str) -> DataFrame:
    """The master table after the change log and then the message feed were merged into it."""
    db = run_database(spark)
    merge_events(spark, change_events(read_table(spark, base, "student_changes")), db)
    good = parse_students(feed(spark, base), keep=("topic", "partition", "offset", "timestamp"))
    return merge_events(spark, message_events(good), db)


STUDENT_MASTER_SQL = CLASSIFIED_MESSAGES_SQL + """
, events AS (
    SELECT id, name, gender, age, "timestamp" AS as_of, 'message' AS source, 'M' AS op, 0 AS change_id,
           "offset", topic, "partition" FROM good
    UNION ALL
    SELECT id, name, gender, age, changed_at, 'change', upper(trim(op)), change_id, 0, '', 0
    FROM student_changes WHERE upper(trim(op)) IN ('I', 'U', 'D')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY as_of DESC, source, change_id DESC, "offset" DESC, topic DESC,
                                                          "partition" DESC) AS n FROM events
)
SELECT id, name, gender, age, as_of, source FROM ranked WHERE n = 1 AND op <> 'D'
"""
