"""Schemas shared by readers, parsers and writers."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve listing fields the stream jobs declare, in their declared order.
CORE_AD_FIELDS: list[tuple[str, T.DataType]] = [
    ("ad_id", T.LongType()),
    ("list_id", T.LongType()),
    ("list_time", T.LongType()),
    ("state", T.StringType()),
    ("type", T.StringType()),
    ("account_name", T.StringType()),
    ("phone", T.StringType()),
    ("region", T.IntegerType()),
    ("category", T.IntegerType()),
    ("company_ad", T.BooleanType()),
    ("subject", T.StringType()),
    ("body", T.StringType()),
]

# The four further fields a detail document carries (price, floor area, address parts).
EXTRA_AD_FIELDS: list[tuple[str, T.DataType]] = [
    ("price", T.LongType()),
    ("area", T.DoubleType()),
    ("region_name", T.StringType()),
    ("area_name", T.StringType()),
]

EXTENDED_AD_FIELDS = CORE_AD_FIELDS + EXTRA_AD_FIELDS


def ad_struct(fields=EXTENDED_AD_FIELDS) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def envelope_schema(fields=CORE_AD_FIELDS) -> T.StructType:
    """``id STRING, data STRUCT<ad STRUCT<...>>`` -- one JSON line per listing."""
    data = T.StructType([T.StructField("ad", ad_struct(fields), True)])
    return T.StructType([T.StructField("id", T.StringType(), True),
                         T.StructField("data", data, True)])


# Column order of a flattened listing table (the envelope id as text first).
FLAT_COLUMNS = ["list_id", "ad_id", "list_time", "state", "type", "account_name", "phone",
                "region", "category", "company_ad", "subject", "body", "price", "area",
                "region_name", "area_name"]

TEXT_COLUMNS = ["state", "type", "account_name", "phone", "subject", "body",
                "region_name", "area_name"]

REGISTRY_SCHEMA = T.StructType([T.StructField("list_id", T.LongType(), True)])
STORE_SCHEMA = T.StructType([T.StructField("id", T.StringType(), True),
                             T.StructField("payload", T.StringType(), True)])

# The record shape of Spark's Kafka source.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])
