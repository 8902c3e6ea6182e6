"""Readers and stores for the raw campaign inputs and derived tables."""

from offerlift.sources.readers import read_events, read_offers, read_profiles
from offerlift.sources.store import load_parquet, load_table, save_parquet, save_table

__all__ = [
    "read_events",
    "read_offers",
    "read_profiles",
    "load_parquet",
    "load_table",
    "save_parquet",
    "save_table",
]
