"""Jobs over the keyed store of zoned readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zonewise.operators import positions, store
from zonewise.plans.common import Telemetry
from zonewise.session import run_dir
from zonewise.sinks.tables import append_rows, export_documents, read_current, replace_table


def _derived_store_rows(t: Telemetry) -> DataFrame:
    """The store rows the stream consumer derives from the stream."""
    return store.store_rows(t.zoned())


def store_keyed_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current items of the store: the newest write of each key."""
    return store.store_keyed_view(Telemetry(spark, folder).table("zone_items"))


def compact_store(spark: SparkSession, log: DataFrame, store_root: str) -> DataFrame:
    """Rewrite a store write log as a new version holding one item per key.

    Readers of ``store_root`` switch from the old version to the new one in
    one step (``sinks.tables.read_current``); compacting the result again
    writes the same rows.
    """
    replace_table(store.store_keyed_view(log), store_root)
    return read_current(spark, store_root)


def zone_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted store, written as a new store version and read back."""
    t = Telemetry(spark, folder)
    return compact_store(spark, t.table("zone_items"), os.path.join(
        run_dir(spark, "zone_store_compaction"), "store"))


def store_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Store versions a retention job may delete, and since when."""
    return store.deletable_versions(Telemetry(spark, folder).table("store_versions"))


def store_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Current store items as one JSON document each, also written as text files."""
    documents = store.document_json(store_keyed_view(spark, folder))
    root = run_dir(spark, "store_documents_export")
    stored = append_rows(documents, os.path.join(root, "keyed"))
    export_documents(stored, os.path.join(root, "documents"))
    return stored


def store_rezone_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Current items whose zone changes under the current thresholds."""
    t = Telemetry(spark, folder)
    return store.rezone_changes(store.store_keyed_view(t.table("zone_items")), t.registry)


def store_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Derived store keys missing from the store or stored with other measures."""
    t = Telemetry(spark, folder)
    return store.reconcile(
        _derived_store_rows(t), store.store_keyed_view(t.table("zone_items"))
    )


def zone_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting this run's zoned readings, written as its next version."""
    t = Telemetry(spark, folder)
    root = os.path.join(run_dir(spark, "zone_store_merge"), "store")
    replace_table(store.merge_into_store(t.table("zone_items"), _derived_store_rows(t)), root)
    return read_current(spark, root)


def consumer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and shard: committed position and records still waiting."""
    t = Telemetry(spark, folder)
    return positions.consumer_backlog(t.table("shard_checkpoints"), t.records)
