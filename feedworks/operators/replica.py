"""Reconciling the warehouse replica with the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.cdc import latest_by_key

RECONCILE_STATUSES = ["match", "mismatch", "missing", "extra"]


def replica_current(replica: DataFrame, keys: Sequence[str] = ("table_name", "id")) -> DataFrame:
    """The replica as a fully merged replacing table reads: latest insert per key."""
    return latest_by_key(replica.select(*keys, "message", "inserted_at"), list(keys), ["inserted_at"])


def reconcile(source: DataFrame, replica: DataFrame, keys: Sequence[str] = ("table_name", "id")) -> DataFrame:
    """Every key of either side, classed as match, mismatch, missing or extra.

    The replica cannot store null, so a null source message equals an empty
    replica message; otherwise text is compared exactly. A full outer join on
    the key: the replica side is already partitioned by the key after its
    collapse, so only the source side is shuffled to meet it.
    """
    keys = list(keys)
    src = source.select(*keys, F.col("message").alias("source_message"), F.lit(True).alias("_in_source"))
    rep = replica_current(replica, keys).select(
        *keys, F.col("message").alias("replica_message"), F.lit(True).alias("_in_replica")
    )
    joined = src.join(rep, keys, "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    in_replica = F.coalesce(F.col("_in_replica"), F.lit(False))
    same = F.coalesce(F.col("source_message"), F.lit("")) == F.col("replica_message")
    status = (
        F.when(in_source & in_replica & same, "match")
        .when(in_source & in_replica, "mismatch")
        .when(in_source, "missing")
        .otherwise("extra")
    )
    return joined.select(*keys, status.alias("status"), "source_message", "replica_message")


def drift_summary(reconciled: DataFrame) -> DataFrame:
    """Number of keys per table and reconcile status."""
    return reconciled.groupBy("table_name", "status").agg(F.count(F.lit(1)).alias("keys"))
