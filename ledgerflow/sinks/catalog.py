"""Catalog tables: safe replacement, parameterised reads and previews.

Tables are Parquet tables in the session catalog. Names are always bound as
identifiers (``IDENTIFIER(:name)``), never pasted into SQL text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(table: str, database: str | None) -> str:
    """``database.table`` when a database is given, else ``table``."""
    return f"{database}.{table}" if database else table


def table_exists(spark: SparkSession, table: str, database: str | None = None) -> bool:
    """Whether the catalog has the table."""
    return spark.catalog.tableExists(table, database)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})


def replace_table(spark: SparkSession, df: DataFrame, table: str, database: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows and schema with ``df``; keep the old table if ``df`` fails.

    The new rows are first written to a staging table. Only when that write has succeeded
    does it take the old table's place, which is dropped last, so a failure at any step
    leaves the old table intact. (For a moment between two renames there is no table.)
    """
    return swap_table(spark, stage_table(spark, df, table, database, partition_by), table, database)


def stage_table(spark: SparkSession, df: DataFrame, table: str, database: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new staging table beside ``table`` and return its name; a failed write leaves nothing."""
    staging = qualified(f"{table}__staging_{uuid.uuid4().hex[:10]}", database)
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(staging)
    except Exception:
        drop_table(spark, staging)
        raise
    return staging


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table; both names carry the database, if any."""
    spark.sql("ALTER TABLE IDENTIFIER(:s) RENAME TO IDENTIFIER(:t)", args={"s": name, "t": new_name})


@contextmanager
def table_swapped(spark: SparkSession, staging: str, target: str) -> Iterator[None]:
    """Put a staging table in the place of ``target``; if that or the block fails, the old table returns.

    The old table is renamed aside and dropped only after the block.
    """
    aside = f"{target}__old_{uuid.uuid4().hex[:10]}" if spark.catalog.tableExists(target) else None
    if aside:
        rename_table(spark, target, aside)
    placed = False
    try:
        rename_table(spark, staging, target)
        placed = True
        yield
    except Exception:
        drop_table(spark, target if placed else staging)
        if aside:
            rename_table(spark, aside, target)
        raise
    if aside:
        drop_table(spark, aside)


def swap_table(spark: SparkSession, staging: str, table: str, database: str | None = None) -> DataFrame:
    """Put a staging table in the place of ``table``, which stays if that fails."""
    target = qualified(table, database)
    with table_swapped(spark, staging, target):
        pass
    return spark.table(target)


def replace_with_rejects(spark: SparkSession, good: DataFrame, table: str, rejects: DataFrame, rejects_table: str,
                         database: str | None = None) -> DataFrame:
    """Replace ``table`` and the table of what was set aside while loading it; return the latter.

    ``table`` is replaced last, so a failure at any step keeps its rows.
    """
    staging = stage_table(spark, good, table, database)
    try:
        stored_rejects = replace_table(spark, rejects, rejects_table, database)
    except Exception:
        drop_table(spark, staging)
        raise
    swap_table(spark, staging, table, database)
    return stored_rejects


def table_query(spark: SparkSession, table: str, sql: str = "SELECT * FROM IDENTIFIER(:table)") -> DataFrame:
    """Run ``sql`` with the table name bound as the ``:table`` identifier parameter.

    A name that does not resolve raises an error rather than giving an empty result.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    return spark.sql(sql, args={"table": table})


def preview(df: DataFrame, rows: int = 20, width: int = 20) -> DataFrame:
    """The first ``rows`` rows with cells longer than ``width`` cut to ``width - 3`` chars plus '...'.

    This is the table ``DataFrame.show()`` prints, as a DataFrame.
    """
    cut = []
    for field in df.schema.fields:
        c = F.col(field.name).cast("string")
        cut.append(F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("...")))
                   .otherwise(c).alias(field.name))
    return df.limit(rows).select(*cut)


def show_preview(df: DataFrame, rows: int = 20) -> None:
    """Print the 20-row preview, cells cut at 20 characters."""
    df.show(rows, truncate=True)


def readback(spark: SparkSession, table: str, show: bool = True) -> DataFrame:
    """Resolve a stored table by name from a fresh session and return ``select *`` of it.

    The new session shares only the catalog with the loading one (no temporary
    views, settings or cached plans), which is what a separate run sees.
    """
    fresh = spark.newSession()
    df = table_query(fresh, table)
    if show:
        show_preview(df)
    return df


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, partition_column: str,
                         database: str | None = None) -> None:
    """Replace only the partitions of ``table`` whose values occur in ``df``.

    Creates the table partitioned by ``partition_column`` on first use; later
    calls use dynamic partition overwrite, leaving all other partitions as they were.
    """
    target = qualified(table, database)
    cols = [c for c in df.columns if c != partition_column] + [partition_column]
    # Rows of one value go to few tasks, and a value with many rows is split.
    ordered = df.select(*cols).hint("rebalance", partition_column)
    if not spark.catalog.tableExists(target):
        ordered.write.format("parquet").partitionBy(partition_column).saveAsTable(target)
        return
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
