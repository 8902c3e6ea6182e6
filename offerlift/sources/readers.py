"""Typed scans of the raw inputs.

Each reader takes a path and a format. Parquet is the normal input; JSON documents (one object
per line, or one array per file with ``multi_line=True``) are read with the same schema, so the
same jobs run on the original export. The schema is always given, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlift.sources.schemas import EVENTS_SCHEMA, OFFERS_SCHEMA, PROFILES_SCHEMA


def _read(spark: SparkSession, path: str, schema, fmt: str | None, multi_line: bool) -> DataFrame:
    fmt = fmt or ("json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("multiLine", multi_line).json(path)
    return reader.format(fmt).load(path)


def read_offers(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """The offer catalogue: id, offer_type, min_value, discount_value, duration, channels."""
    return _read(spark, path, OFFERS_SCHEMA, fmt, multi_line)


def read_profiles(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """Customer profiles: id, gender, age, registered_on (YYYYMMDD number), credit_card_limit."""
    return _read(spark, path, PROFILES_SCHEMA, fmt, multi_line)


def read_events(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """The event log: account_id, event, nested value payload and time_since_test_start."""
    return _read(spark, path, EVENTS_SCHEMA, fmt, multi_line)
