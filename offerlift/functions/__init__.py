"""Column expressions shared by the operators; all are built-in Spark functions."""

from offerlift.functions.columns import (
    band_label,
    event_offer_id,
    hash_uniform,
    poisson_one,
    rank_band,
    ratio,
)

__all__ = ["band_label", "event_offer_id", "hash_uniform", "poisson_one", "rank_band", "ratio"]
