"""Explicit schemas of the three raw inputs, so scans never infer types."""

from pyspark.sql import types as T

OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("discount_value", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("registered_on", T.LongType()),
        T.StructField("credit_card_limit", T.DoubleType()),
    ]
)

# The payload's keys depend on the event kind; one of them has a space in its name.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("offer id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("reward", T.DoubleType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("value", PAYLOAD_SCHEMA),
        T.StructField("time_since_test_start", T.DoubleType()),
    ]
)

# Flattened event log written by the ingest job.
FLAT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
    ]
)
