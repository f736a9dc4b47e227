"""Change data capture (CDC) replica of frequently updated tables, fed by the source's change log.

Every changed row stores the ID of its latest change, and a deleted key is kept as a tombstone.
Late or duplicate changes are therefore detected and never overwrite a newer one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.functions.values import is_true
from duebell.operators.skew import lookup
from duebell.session import run_concurrently
from duebell.sources.schemas import ALL_SCHEMAS, CHANGE_LOG_TABLE, SCHEMAS
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.location import PathLike
from duebell.storage.scratch import temporary_table
from duebell.storage.stored import KeyedTable, load
from duebell.streaming.runtime import StreamJob, StreamOptions, append_idempotent

# Maps each replicated table to its key column and that column's name in the change log
REPLICA_KEYS = {
    "checkout": ("item_record_id", "item_record_id"),
    "hold_request": ("id", "hold_id"),
    "item_record": ("id", "record_id"),
    "patron_record": ("id", "record_id"),
    "record_metadata": ("id", "record_id"),
}
CHANGE_METADATA_SCHEMA = "change_id bigint, deleted boolean"
OPERATIONS = ("insert", "update", "delete")
CHANGE_METADATA_COLUMNS = ("id", "commit_no", "committed_gmt", "operation")


def stream_source_replica(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally replicate loans, holds, copies, balances and metadata without a full extract.

    The first call snapshots the five tables. After that, the latest change for a key replaces all
    its rows. Changes with an unknown table or operation, or a null key, go to the ``quarantine``
    table. Returns all rows of the replica using the change log's column names.
    """
    tables = open_tables(spark, source)
    job = StreamJob(spark, "source_replica", output, options)
    quarantine_table = job.table("quarantine", ALL_SCHEMAS[CHANGE_LOG_TABLE])
    cdc_defaults = {"change_id": F.lit(None), "deleted": F.lit(False)}
    replicas = {
        name: job.keyed_table(
            name, f"{SCHEMAS[name].toDDL()}, {CHANGE_METADATA_SCHEMA}", [key]
        )
        for name, (key, _) in REPLICA_KEYS.items()
    }
    uninitialized = [
        name for name, replica in replicas.items() if replica.is_unwritten()
    ]
    run_concurrently(
        spark,
        lambda name: replicas[name].replace(tables[name].withColumns(cdc_defaults)),
        uninitialized,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_idempotent(quarantine_table, batch.filter(~_is_valid_change()), batch_id)
        valid_changes = batch.filter(_is_valid_change())
        run_concurrently(
            spark,
            lambda name: _apply_changes(replicas[name], name, valid_changes),
            REPLICA_KEYS,
        )

    job.drain(job.arriving(tables, CHANGE_LOG_TABLE), process_batch)

    current_tables = open_replica(spark, tables, job.folder.uri)
    table_dfs = [
        current_tables[name]
        .withColumnRenamed(*key_names)
        .withColumn("table_name", F.lit(name))
        for name, key_names in REPLICA_KEYS.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    return combined_df.select(
        [
            n
            for n in ALL_SCHEMAS[CHANGE_LOG_TABLE].names
            if n not in CHANGE_METADATA_COLUMNS
        ]
    )


def open_replica(
    spark: SparkSession, fallback_source: Source, output: PathLike
) -> Tables:
    """Open the current replica as a job source, reading other tables from ``fallback_source``."""
    active_dfs = {
        name: load(spark, f"{output}/{name}").filter("NOT deleted")
        for name in REPLICA_KEYS
    }
    replica_dfs = {
        name: df.select(SCHEMAS[name].names) for name, df in active_dfs.items()
    }
    return open_tables(spark, fallback_source).replacing(**replica_dfs)


def _is_valid_change() -> Column:
    keys = [
        F.when(F.col("table_name") == name, F.col(key))
        for name, (_, key) in REPLICA_KEYS.items()
    ]
    return is_true(F.col("operation").isin(*OPERATIONS)) & F.coalesce(*keys).isNotNull()


def _apply_changes(
    replica: KeyedTable, table_name: str, valid_changes: DataFrame
) -> None:
    key, change_log_key = REPLICA_KEYS[table_name]
    value_columns = [column for column in SCHEMAS[table_name].names if column != key]
    is_deleted = (F.col("operation") == "delete").alias("deleted")
    latest_state = F.max_by(
        F.struct(*value_columns, F.col("id").alias("change_id"), is_deleted), "id"
    )
    latest_changes = (
        valid_changes.filter(F.col("table_name") == table_name)
        .groupBy(change_log_key)
        .agg(latest_state.alias("state"))
        .select(F.col(change_log_key).alias(key), "state.*")
    )
    with temporary_table(latest_changes) as changes:
        if not changes.isEmpty():
            applied_ids = (
                replica.read_near(changes)
                .selectExpr(key, "change_id AS applied")
                .dropna()
            )
            joined_df = lookup(changes, applied_ids, key, "left")
            replica.upsert(joined_df.filter("applied IS NULL OR applied < change_id"))
