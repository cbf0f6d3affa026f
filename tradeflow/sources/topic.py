"""Topic records: reading, provenance metadata, routing, decoding into raw rows and publishing.

Records have the Kafka source's columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``). A live deployment reads them with the Kafka source; offline, and in
tests, the same columns come from Parquet files read as a file stream. Everything downstream of the
read is identical for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tradeflow.functions import envelope

# The Kafka source's fixed record schema.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

METADATA_COLUMNS = ["record_topic", "record_partition", "record_offset", "record_key", "record_timestamp"]
# The sink's own columns, named apart from envelope keys.
REASON, VALUE_TEXT, OUTCOME = "$reason", "$value_text", "$outcome"

# Micro-batch bounds of the ingest: at most this many records per batch, and one batch per interval.
MAX_RECORDS_PER_BATCH = 10_000
MAX_BYTES_PER_BATCH = 20_000_000
BATCH_INTERVAL = "10 seconds"
MAX_PARALLEL_TASKS = 8


def read_topic(
    spark: SparkSession,
    topics: list[str],
    source: str = "files",
    path: str | None = None,
    file_glob: str | None = None,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of topic records for ``topics``.

    ``source="kafka"`` subscribes with the Kafka source (``options`` carries the servers and security
    settings; batches are capped at :data:`MAX_RECORDS_PER_BATCH` records and the read is split into at
    least :data:`MAX_PARALLEL_TASKS` tasks). ``source="files"`` reads Parquet files with the same columns
    from ``path``, optionally only those matching ``file_glob``, at most ``max_files_per_trigger`` files
    per batch.
    """
    if source == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(topics))
            # A new stream starts with the records already on the topic.
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(MAX_RECORDS_PER_BATCH))
            .option("minPartitions", str(MAX_PARALLEL_TASKS))
        )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.parquet(path).where(F.col("topic").isin(*topics))


def with_record_metadata(records: DataFrame, keep_value: bool = True) -> DataFrame:
    """Provenance columns from topic, partition, offset, key (UTF-8 text) and broker time."""
    cols = [
        F.col("topic").alias("record_topic"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("timestamp").alias("record_timestamp"),
    ]
    if keep_value:
        cols.append(F.col("value"))
    return records.select(*cols)


def route(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add ``target_table`` from an exact topic-to-table map; records of unmapped topics are dropped."""
    table = F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), F.col("topic"))
    return records.where(F.col("topic").isin(*mapping.keys())).withColumn("target_table", table)


def route_topics(records: DataFrame, mapping: dict[str, str]) -> dict[str, DataFrame]:
    """One DataFrame per mapped table, each holding the records of its topics."""
    routed = route(records, mapping)
    return {table: routed.where(F.col("target_table") == table).drop("target_table") for table in set(mapping.values())}


# Columns of the raw table that every record has.
RAW_SCHEMA = StructType([
    StructField("record_topic", StringType()),
    StructField("record_partition", IntegerType()),
    StructField("record_offset", LongType()),
    StructField("record_key", StringType()),
    StructField("record_timestamp", TimestampType()),
    *envelope.ENVELOPE_SCHEMA.fields,
])
# Where a landed record keeps the rest of its envelope, until a read turns the keys into columns.
OTHER_KEYS = "$other_keys"
OTHER_KEYS_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))


def decode_records(records: DataFrame) -> DataFrame:
    """Records with their envelope decoded, plus :data:`REASON` (null when the record lands).

    Rows hold :data:`RAW_SCHEMA` and, in :data:`OTHER_KEYS`, every other key of the envelope. The reason is
    tombstone, not_json or not_object for records that go to the quarantine, which also keeps
    :data:`VALUE_TEXT` (invalid UTF-8 replaced).
    """
    parsed = envelope.with_parsed(with_record_metadata(records))
    return parsed.select(
        *METADATA_COLUMNS,
        *envelope.decode_columns(F.col("_env")),
        envelope.other_keys(F.col("_env"), F.col("value").cast("string")).alias(OTHER_KEYS),
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("_env").isNull(), F.lit("not_json"))
        .when(~envelope.is_object(F.col("_env")), F.lit("not_object"))
        .alias(REASON),
        F.make_valid_utf8(F.col("value").cast("string")).alias(VALUE_TEXT),
    )


def landed(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_records` that belong in the raw table, with its columns."""
    return with_key_columns(decoded.where(F.col(REASON).isNull()))


def key_columns(rows: DataFrame) -> dict[str, StructField]:
    """A column for each key in :data:`OTHER_KEYS`, in the order they are written.

    Only that narrow column is read, and only the distinct keys reach the driver. Keys of mixed, nested or
    null kind become strings. A key that differs from another column only in case gets a number behind its name.
    """
    found = rows.select(F.posexplode(OTHER_KEYS).alias("at", "e")).select("at", "e.key", envelope.json_kind(F.parse_json("e.value")).alias("kind"))
    kinds = F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))
    keys = found.groupBy("key").agg(F.min("at").alias("at"), envelope.value_type(kinds).alias("type")).collect()
    columns, taken = {}, {name.lower() for name in RAW_SCHEMA.names}
    for row in sorted(keys, key=lambda r: (r["at"], r["key"])):
        name, n = row["key"], 1
        while name.lower() in taken:
            n += 1
            name = f"{row['key']}_{n}"
        taken.add(name.lower())
        columns[row["key"]] = StructField(name, _TYPES.get(row["type"], StringType()))
    return columns


def with_key_columns(rows: DataFrame) -> DataFrame:
    """Landed rows as the raw table: :data:`RAW_SCHEMA`, then one nullable column per other envelope key."""

    def column(key: str, field: StructField) -> Column:
        text = F.get(F.filter(OTHER_KEYS, lambda e: e["key"] == key), 0)["value"]
        value = envelope.typed(F.parse_json(text), field.dataType)
        if isinstance(field.dataType, StringType):  # values of other kinds stay as their JSON text
            value = F.coalesce(value, F.nullif(text, F.lit("null")))
        return value.alias(field.name)

    return rows.select(*RAW_SCHEMA.names, *(column(key, field) for key, field in key_columns(rows).items()))


def quarantined(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_records` that cannot be decoded, with position and reason."""
    return decoded.where(F.col(REASON).isNotNull()).select(
        F.col("record_topic").alias("topic"),
        F.col("record_partition").alias("partition"),
        F.col("record_offset").alias("offset"),
        F.col(REASON).alias("reason"),
        F.col(VALUE_TEXT).alias("value_text"),
    )


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Every record with its position, whether it decodes to an object, and its trade_msg and timestamp."""
    parsed = envelope.with_parsed(records.select("topic", "partition", "offset", "value"))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        envelope.is_object(F.col("_env")).alias("decodable"),
        *envelope.decode_columns(F.col("_env")),
    )


def envelope_report(records: DataFrame) -> DataFrame:
    """Records per (topic, defect class); partial aggregation keeps the shuffle to a few rows per task."""
    parsed = envelope.with_parsed(records.select("topic", "value"))
    return parsed.groupBy("topic", envelope.defect(F.col("value"), F.col("_env")).alias("defect")).agg(
        F.count(F.lit(1)).alias("records")
    )


def _envelope_key_stats(records: DataFrame) -> DataFrame:
    """Per top-level key: records having it, non-null values, JSON kinds seen, first written position.

    Names, kinds and positions are gathered as arrays inside each record before the explode, so
    the envelope text is never copied per key.
    """
    texts = records.select(envelope.value_text(F.col("value")).alias("_text"))
    objects = envelope.with_parsed(texts, "_text").where(envelope.is_object(F.col("_env")))
    fields = objects.select(
        "_text", F.try_variant_get(F.col("_env"), "$", "map<string,variant>").alias("_m")
    ).select(
        F.arrays_zip(
            F.map_keys("_m").alias("key_name"),
            F.transform(F.map_values("_m"), envelope.json_kind).alias("k"),
            # Where each key is written in its envelope, to order new columns as they appear.
            F.transform(F.map_keys("_m"), lambda key: F.instr(F.col("_text"), F.concat(F.lit('"'), key, F.lit('"')))).alias("pos"),
        ).alias("_f")
    )
    entries = fields.select(F.explode("_f").alias("e")).select("e.key_name", "e.k", "e.pos")
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records_with_key"),
        F.count_if(F.col("k") != "null").alias("non_null_records"),
        F.collect_set(F.when(F.col("k") != "null", F.col("k"))).alias("kinds"),
        F.min("pos").alias("first_position"),
    )


def infer_envelope_keys(records: DataFrame) -> DataFrame:
    """One row per top-level envelope key: value_type, records_with_key and non_null_records.

    Grouping is by key name, a handful of values, and partial aggregation reduces each task's rows
    to one per key before the shuffle.
    """
    return _envelope_key_stats(records).select(
        "key_name", envelope.value_type(F.col("kinds")).alias("value_type"), "records_with_key", "non_null_records"
    )


_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType(), "boolean": BooleanType()}


def publish(raw: DataFrame, topic: str) -> DataFrame:
    """Raw rows as topic records (key null, value = JSON envelope) ready for the Kafka or file sink."""
    return raw.select(
        F.lit(None).cast("binary").alias("key"),
        envelope.encode(F.col("trade_msg"), F.col("timestamp")).alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_topic(records: DataFrame, sink: str = "files", path: str | None = None, options: dict | None = None) -> None:
    """Send published records: to Kafka (``options`` carries the servers) or as Parquet files with
    the topic source's columns, appended to ``path``."""
    if sink == "kafka":
        writer = records.select("key", "value", "topic").write.format("kafka")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    records.write.mode("append").parquet(path)
