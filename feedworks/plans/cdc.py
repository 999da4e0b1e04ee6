"""Replication jobs over a data folder: change topic to change log, state and checks.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Jobs that write (the change log, replica tables,
compaction) write into a fresh folder under the session's checkpoint root
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions.protobuf import message_definition
from feedworks.operators import cdc, records, replica, topics
from feedworks.plans.tables import load, stream
from feedworks.session import stored, work_dir
from feedworks.sources.topics import append_table
from feedworks.streaming import jobs

DEMO_TABLES = cdc.DEMO_TABLES
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
SNAPSHOT_TS_MS = 1709251200000


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "cdc_messages")


def _demo_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.usable_changes(_messages(spark, root), DEMO_TABLES)


def cdc_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current row per (source table, key) over every captured table, deletes applied."""
    return cdc.current_state(cdc.usable_changes(_messages(spark, root)))


def cdc_replicate_keep_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Replica as insert-only views leave it: deletes ignored, last written value kept."""
    return cdc.state_without_deletes(_demo_changes(spark, root))


def cdc_state_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The two replicated tables as they stood at ``as_of`` (capture time)."""
    return cdc.state_as_of(_demo_changes(spark, root), F.lit(as_of))


def cdc_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals, in log positions, of every version of every replicated row."""
    return cdc.row_history(_demo_changes(spark, root))


def cdc_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captured changes per source schema, table, op and UTC day."""
    return cdc.change_counts(cdc.usable_changes(_messages(spark, root)))


def cdc_replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Approximate capture-to-broker lag percentiles per source table and UTC day."""
    return cdc.replication_lag(cdc.usable_changes(_messages(spark, root), per_position=True))


def change_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The last change per key, delete markers kept, written to a new folder."""
    out = work_dir(spark, "compacted-log")
    compacted = cdc.compacted_log(_demo_changes(spark, root))
    compacted.repartitionByRange("table_name", "id").sortWithinPartitions("table_name", "id").write.mode(
        "errorifexists"
    ).parquet(out + "/log")
    return spark.read.parquet(out + "/log").select("table_name", "id", "op", "message", "seq")


def cdc_log_sink(spark: SparkSession, root: str) -> DataFrame:
    """Load the change topic into the append-only change log; rejects kept apart.

    Both are written in one pass over the topic, in folders of their own.
    """
    out = work_dir(spark, "change-log")
    records = cdc.sorted_records(_messages(spark, root)).withColumn("log_part", F.col("source_table"))
    append_table(records, out, partition_by=["loaded", "log_part"])
    return cdc.loaded_records(spark.read.schema(records.schema).parquet(out))


def cdc_table_view(spark: SparkSession, root: str, table: str = "demo_table1") -> DataFrame:
    """One source table's view of the change log: after-image id and message, every version."""
    return cdc.table_view(cdc.change_log(_messages(spark, root)), table).select(
        "partition", "offset", "id", "message", "seq"
    )


def cdc_replicate(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = 256, compact_every: int = 16
) -> DataFrame:
    """The whole replication job as a checkpointed stream over the change topic.

    Each micro-batch quarantines unloadable records, appends to the change log
    and writes its winning change per key; the latest-row table of each
    source table is then the collapse of those winners, deletes applied.
    Called again with the same ``out`` folder, the job loads only what has
    arrived since; by default each call has a new folder. After every
    ``compact_every`` batches their winners are merged into one table, so that
    the collapse reads it and the few newer batches, however long the job has run.
    """
    out = out or work_dir(spark, "replicate")
    topic = stream(spark, root, "cdc_messages", maxFilesPerTrigger=str(files_per_batch))
    jobs.replicate_stream(topic, out, DEMO_TABLES, compact_every=compact_every)
    return jobs.write_replica_tables(spark, out)


def cdc_snapshot(spark: SparkSession, root: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Every existing source row as a snapshot read event."""
    return cdc.snapshot_events(load(spark, root, "source_rows"), ts_ms).select(
        "table_name", "id", "before", "after", "source", "ts_ms", "op"
    )


def cdc_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Create, update and delete events with before and after images, from committed writes."""
    return cdc.change_events(load(spark, root, "row_mutations"))


def mutations_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each source table after replaying all committed writes in log order."""
    return cdc.mutations_state(load(spark, root, "row_mutations"))


def cdc_merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot feed and the change feed merged into one, every event kept."""
    snapshot = cdc.snapshot_events(load(spark, root, "source_rows"))
    changes = cdc.change_events(load(spark, root, "row_mutations"))
    return cdc.event_messages(cdc.merge_feeds(snapshot, changes))


def cdc_include_tables(spark: SparkSession, root: str, include_list: str = "public.demo_table1,public.demo_table2") -> DataFrame:
    """Change records of the tables on the capture include list."""
    decoded = cdc.decode_changes(cdc.drop_tombstones(_messages(spark, root))).filter("is_object")
    kept = cdc.include_tables(decoded, cdc.parse_include_list(include_list))
    return kept.select("partition", "offset", "seq", "source_schema", "source_table")


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Topic records without the null-valued tombstones."""
    return cdc.drop_tombstones(_messages(spark, root))


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The replica as a fully merged replacing table reads: latest insert per key."""
    return replica.replica_current(load(spark, root, "replica_rows"))


def replica_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each key of source or replica as match, mismatch, missing or extra."""
    return replica.reconcile(load(spark, root, "source_rows"), load(spark, root, "replica_rows"))


def replica_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keys per table and reconcile status."""
    return replica.drift_summary(replica_reconcile(spark, root))


def cdc_record_key(spark: SparkSession, root: str) -> DataFrame:
    """Each change's rendered message key, checked against the stored key."""
    return cdc.record_keys(_messages(spark, root))


def skip_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Non-tombstone change records split into accepted and rejected; rejects written apart."""
    split = records.split_malformed(cdc.distinct_records(_messages(spark, root)))
    out = work_dir(spark, "malformed")
    append_table(split.filter(~F.col("accepted")).select("topic", "partition", "offset", "value"), out + "/rejected")
    return split.select("partition", "offset", "accepted")


def conform_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Change records fitted to the change-log table by name and type."""
    objects = cdc.distinct_records(_messages(spark, root)).filter(J.parse_json_object(F.col("value")).isNotNull())
    conformed = records.conform_changes(objects)
    return conformed.select(
        "partition", "offset", "accepted", "before_id", "before_message", "after_id", "after_message",
        "source_table", "ts_ms", "op",
    )


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and load outcome over the change and post topics."""
    return records.quarantine_report(_messages(spark, root), load(spark, root, "post_messages"))


def cdc_lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes whose before image does not continue the row's last captured state."""
    return cdc.lost_changes(cdc.usable_changes(_messages(spark, root)))


def cdc_hot_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The busiest keys per source table and day."""
    return cdc.hot_keys(cdc.usable_changes(_messages(spark, root)), k)


def topic_schema_registry(spark: SparkSession, root: str) -> DataFrame:
    """Fields and types of the records that the change topic and the post topic carry."""
    return records.schema_registry(_messages(spark, root), load(spark, root, "post_messages"))


def cdc_protobuf_topic(spark: SparkSession, root: str) -> DataFrame:
    """The change topic written again in Protobuf, beside its definition and the records that don't fit it."""
    out = work_dir(spark, "protobuf-topic")
    encoded = stored(topics.encode_changes(_messages(spark, root)), "encoded-changes")
    good = encoded.filter("fits").select(*topics.POSITION, "key", F.col("encoded").alias("value"))
    good.write.parquet(out + "/topic")
    encoded.filter(~F.col("fits")).select(*topics.POSITION, "key", "value").write.parquet(out + "/rejected")
    definition = message_definition("Change", topics.CHANGE_MESSAGE)
    spark.createDataFrame([(definition,)], "value string").coalesce(1).write.text(out + "/definition")
    return spark.read.parquet(out + "/topic")


def cdc_topic_rebalance(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """The change topic written again over ``partitions`` even partitions."""
    out = work_dir(spark, "rebalanced-topic")
    moved = topics.rebalance(_messages(spark, root), partitions)
    moved.sortWithinPartitions("topic", "partition", "offset").write.parquet(out)
    return spark.read.parquet(out)


# The connector's topic routing: every table of the public schema goes to one topic.
ROUTE_REGEX = "DockerServer.public.(.*)"
ROUTE_REPLACEMENT = "demo_data"


def route_topic(spark: SparkSession, root: str, regex: str = ROUTE_REGEX, replacement: str = ROUTE_REPLACEMENT) -> DataFrame:
    """Each change record's capture topic and the topic it is routed to."""
    decoded = cdc.decode_changes(cdc.distinct_records(_messages(spark, root))).filter("is_object")
    original = F.concat(F.lit("DockerServer."), F.col("source_schema"), F.lit("."), F.col("source_table"))
    return decoded.select(
        "partition", "offset", original.alias("original_topic"),
        cdc.route_topic(original, regex, replacement).alias("routed_topic"),
    )



def decode_decimals(encoded: DataFrame, columns: dict[str, tuple[int, int]]) -> DataFrame:
    """Replace each base64 decimal column, named with its (precision, scale), by its decimal value."""
    from feedworks.functions.decimal import decode_base64_decimal

    return encoded.withColumns(
        {name: decode_base64_decimal(F.col(name), precision, scale) for name, (precision, scale) in columns.items()}
    )


# ---- reference SQL (DuckDB, over the input tables registered as views) ----------
#
# Independent statements of what several jobs above return, used by the tests
# to check them. They share the decoding of the change topic, written afresh
# here with DuckDB's JSON functions rather than the library's code.


def _json_bigint(field: str) -> str:
    """A JSON integer field as BIGINT, null for any other JSON type."""
    path = f"'$.\"{field}\"'"
    return (
        f"CASE WHEN json_type(value, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(value, {path}) AS BIGINT) END"
    )


def _uint32_ok(field: str) -> str:
    """The id field is absent, JSON null, or an integer from 0 to 4294967295."""
    path = f"'$.\"{field}\"'"
    return (
        f"(json_type(value, {path}) IS NULL OR json_type(value, {path}) = 'NULL' "
        f"OR coalesce({_json_bigint(field)} BETWEEN 0 AND 4294967295, false))"
    )


# Distinct topic records holding a JSON object, with typed envelope fields.
DECODED_CHANGES_CTE = f"""
objects AS (
    SELECT DISTINCT "partition", "offset", "timestamp", "key", value
    FROM cdc_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
decoded AS (
    SELECT
        "partition", "offset", "timestamp", "key",
        {_json_bigint("before.id")} AS before_id,
        json_extract_string(value, '$."before.message"') AS before_message,
        {_json_bigint("after.id")} AS after_id,
        json_extract_string(value, '$."after.message"') AS after_message,
        json_extract_string(value, '$."source.schema"') AS source_schema,
        json_extract_string(value, '$."source.table"') AS source_table,
        {_json_bigint("source.ts_ms")} AS source_ts_ms,
        {_json_bigint("ts_ms")} AS ts_ms,
        json_type(value, '$.ts_ms') AS ts_ms_type,
        json_extract_string(value, '$.op') AS op,
        {_json_bigint("source.lsn")} AS seq,
        {_uint32_ok("before.id")} AND {_uint32_ok("after.id")} AS ids_ok
    FROM objects
),
changes AS (
    SELECT *, coalesce(after_id, before_id) AS id
    FROM decoded
    WHERE op IN ('r', 'c', 'u', 'd') AND ids_ok AND seq IS NOT NULL
),
demo_changes AS (
    SELECT * FROM changes
    WHERE source_schema = 'public' AND source_table IN ('demo_table1', 'demo_table2')
)"""

# Current row per (table, id) over every captured table: the highest seq decides, deletes leave no row.
CURRENT_STATE_SQL = f"""
WITH {DECODED_CHANGES_CTE},
ranked AS (
    SELECT source_table AS table_name, id, op, after_message AS message,
           row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC) AS rn
    FROM changes
)
SELECT table_name, id, message FROM ranked WHERE rn = 1 AND op <> 'd'
"""

# The two replicated tables with deletes applied, as the replication job leaves them.
REPLICATED_TABLES_SQL = f"""
WITH {DECODED_CHANGES_CTE},
ranked AS (
    SELECT source_table AS table_name, id, op, after_message AS message,
           row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC) AS rn
    FROM demo_changes
)
SELECT table_name, id, message FROM ranked WHERE rn = 1 AND op <> 'd'
"""

# The two replicated tables at 2024-03-15 00:00 UTC: changes captured up to then decide.
STATE_AS_OF_SQL = f"""
WITH {DECODED_CHANGES_CTE},
ranked AS (
    SELECT source_table AS table_name, id, op, after_message AS message,
           row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC) AS rn
    FROM demo_changes
    WHERE source_ts_ms <= epoch_ms(TIMESTAMP '2024-03-15 00:00:00')
)
SELECT table_name, id, message FROM ranked WHERE rn = 1 AND op <> 'd'
"""

# Deletes ignored: the last written after-image per (table, after id).
STATE_WITHOUT_DELETES_SQL = f"""
WITH {DECODED_CHANGES_CTE},
ranked AS (
    SELECT source_table AS table_name, after_id AS id, after_message AS message,
           row_number() OVER (PARTITION BY source_table, after_id ORDER BY seq DESC) AS rn
    FROM demo_changes
    WHERE op <> 'd'
)
SELECT table_name, id, message FROM ranked WHERE rn = 1
"""

# Version intervals: each non-delete change is valid until the key's next change.
ROW_HISTORY_SQL = f"""
WITH {DECODED_CHANGES_CTE},
once AS (
    SELECT DISTINCT source_table, id, seq, op, after_message FROM demo_changes
),
linked AS (
    SELECT *, lead(seq) OVER (PARTITION BY source_table, id ORDER BY seq) AS next_seq FROM once
)
SELECT source_table AS table_name, id, seq AS valid_from, next_seq AS valid_to, after_message AS message
FROM linked WHERE op <> 'd'
"""

# Distinct changes per schema, table, op and UTC day of capture.
CHANGE_COUNTS_SQL = f"""
WITH {DECODED_CHANGES_CTE}
SELECT source_schema, source_table, op, CAST(epoch_ms(source_ts_ms) AS DATE) AS day,
       CAST(count(DISTINCT seq) AS BIGINT) AS changes
FROM changes
GROUP BY ALL
"""

# The flat change log: loadable records once per topic position.
CHANGE_LOG_SQL = f"""
WITH {DECODED_CHANGES_CTE}
SELECT "partition", "offset", before_id, before_message, after_id, after_message, source_table, ts_ms, op, seq
FROM decoded
WHERE op IN ('r', 'c', 'u', 'd') AND ids_ok
  AND (ts_ms_type IS NULL OR ts_ms_type = 'NULL' OR coalesce(ts_ms >= 0, false))
"""

# One table's view of the change log: after-image id and message of every version.
TABLE_VIEW_SQL = f"""
WITH {DECODED_CHANGES_CTE}
SELECT "partition", "offset", after_id AS id, after_message AS message, seq
FROM decoded
WHERE op IN ('r', 'c', 'u', 'd') AND ids_ok
  AND (ts_ms_type IS NULL OR ts_ms_type = 'NULL' OR coalesce(ts_ms >= 0, false))
  AND source_table = 'demo_table1'
"""

# Records of the include-listed tables, repeats kept.
INCLUDE_TABLES_SQL = f"""
SELECT "partition", "offset",
       {_json_bigint("source.lsn")} AS seq,
       json_extract_string(value, '$."source.schema"') AS source_schema,
       json_extract_string(value, '$."source.table"') AS source_table
FROM cdc_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND regexp_full_match(
      json_extract_string(value, '$."source.schema"') || '.' || json_extract_string(value, '$."source.table"'),
      '(public.demo_table1)|(public.demo_table2)')
"""

# Topic records without tombstones.
DROP_TOMBSTONES_SQL = """
SELECT topic, "partition", "offset", "timestamp", "key", value FROM cdc_messages WHERE value IS NOT NULL
"""

# The rendered message key of each change and whether it equals the stored key.
RECORD_KEY_SQL = f"""
WITH {DECODED_CHANGES_CTE},
keyed AS (
    SELECT "partition", "offset", "key",
           'Struct{{id=' || coalesce(
               CASE WHEN json_type(value, '$."after.id"') NOT IN ('NULL') THEN json_extract_string(value, '$."after.id"') END,
               CASE WHEN json_type(value, '$."before.id"') NOT IN ('NULL') THEN json_extract_string(value, '$."before.id"') END
           ) || '}}' AS rendered_key
    FROM objects
)
SELECT "partition", "offset", rendered_key, coalesce(rendered_key = "key", false) AS matches FROM keyed
"""

# Each table after replaying its committed writes: the highest lsn per key decides.
MUTATIONS_STATE_SQL = """
WITH ranked AS (
    SELECT table_name, id, message, is_delete,
           row_number() OVER (PARTITION BY table_name, id ORDER BY lsn DESC) AS rn
    FROM row_mutations
)
SELECT table_name, id, message FROM ranked WHERE rn = 1 AND NOT is_delete
"""

# Create, update and delete events: a key is live after a non-delete write.
CHANGE_EVENTS_SQL = """
WITH linked AS (
    SELECT *,
           lag(is_delete) OVER (PARTITION BY table_name, id ORDER BY lsn) AS prev_is_delete,
           lag(message) OVER (PARTITION BY table_name, id ORDER BY lsn) AS prev_message
    FROM row_mutations
),
staged AS (
    SELECT *, coalesce(NOT prev_is_delete, false) AS live FROM linked
)
SELECT lsn AS seq, table_name, id,
       CASE WHEN is_delete THEN 'd' WHEN live THEN 'u' ELSE 'c' END AS op,
       CASE WHEN live THEN {'id': id, 'message': prev_message} END AS before,
       CASE WHEN NOT is_delete THEN {'id': id, 'message': message} END AS after,
       epoch_us(committed_at) // 1000 AS ts_ms
FROM staged
WHERE NOT is_delete OR live
"""

# The replica as a fully merged replacing table: latest insert per key.
REPLICA_LATEST_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY inserted_at DESC) AS rn FROM replica_rows
)
SELECT table_name, id, message, inserted_at FROM ranked WHERE rn = 1
"""

# Source against replica per key; a null source message equals an empty replica message.
RECONCILE_SQL = f"""
WITH latest AS ({REPLICA_LATEST_SQL}),
src AS (SELECT DISTINCT table_name, id, message FROM source_rows)
SELECT coalesce(s.table_name, r.table_name) AS table_name,
       coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing'
            WHEN s.id IS NULL THEN 'extra'
            WHEN coalesce(s.message, '') = r.message THEN 'match'
            ELSE 'mismatch' END AS status,
       s.message AS source_message,
       r.message AS replica_message
FROM src s FULL OUTER JOIN latest r ON s.table_name = r.table_name AND s.id = r.id
"""

# Keys per table and reconcile status.
DRIFT_SUMMARY_SQL = f"""
SELECT table_name, status, CAST(count(*) AS BIGINT) AS keys FROM ({RECONCILE_SQL}) GROUP BY ALL
"""

# Changes whose before image is not the state that the row's last change left.
LOST_CHANGES_SQL = f"""
WITH {DECODED_CHANGES_CTE},
once AS (
    SELECT DISTINCT source_schema, source_table, id, seq, op, before_message, after_message
    FROM changes WHERE id IS NOT NULL
),
seen AS (
    SELECT *, lag(seq) OVER w AS previous_seq, lag(op) OVER w AS last_op, lag(after_message) OVER w AS last_message
    FROM once WINDOW w AS (PARTITION BY source_schema, source_table, id ORDER BY seq)
),
states AS (SELECT *, previous_seq IS NULL OR last_op = 'd' AS absent FROM seen)
SELECT source_schema, source_table, id, seq, op, previous_seq,
       CASE WHEN NOT absent THEN last_message END AS expected_message, before_message
FROM states
WHERE (op IN ('u', 'd') AND (absent OR last_message IS DISTINCT FROM before_message)) OR (op = 'c' AND NOT absent)
"""

# Top-level fields and types of the JSON objects on both topics.
SCHEMA_REGISTRY_SQL = """
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value
    FROM (SELECT * FROM cdc_messages UNION ALL SELECT * FROM post_messages)
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
fields AS (
    SELECT topic, "partition", "offset", "timestamp", value, unnest(json_keys(value)) AS field FROM records
),
typed AS (
    SELECT topic, field, "timestamp",
        CASE json_type(value, '$."' || field || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value, '$."' || field || '"')) END AS type
    FROM fields
),
counted AS (
    SELECT topic, field, type, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM typed GROUP BY ALL
)
SELECT topic, field, type, records, first_seen, last_seen,
    sum(records) OVER (PARTITION BY topic, field) = (SELECT count(*) FROM records r WHERE r.topic = counted.topic) AS always_present
FROM counted
"""
