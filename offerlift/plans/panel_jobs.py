"""Jobs that ingest the raw inputs and build the customer-by-wave panel.

Each job takes a Spark session and the folder holding ``offer_catalog``, ``profiles`` and
``customer_events`` and returns one table. Jobs that write a table put a new version in
force, under the data folder's own name in the warehouse, and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.operators import features as X
from offerlift.operators import panel as P
from offerlift.plans.context import Campaign
from offerlift.sources.store import load_table, save_table


def _save_panel(c: Campaign) -> DataFrame:
    """The panel as the catalog table ``modeling_panel_<data folder>``, where other programs find it."""
    name = f"modeling_panel_{c.label}"
    save_table(c.panel, name, c.output("panel"))
    return load_table(c.spark, name)


# ----------------------------------------------------------------------------------------------
# Ingest
# ----------------------------------------------------------------------------------------------


def ingest_offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue with ``offer_id`` and one-hot channels, written as the cleaned catalogue."""
    c = Campaign.of(spark, data_dir)
    cols = ["offer_id", "offer_type", "min_value", "discount_value", "duration",
            "ch_web", "ch_email", "ch_mobile", "ch_social", "n_channels"]
    return c.save(c.offers.select(*cols), "offers_clean").select(*cols)


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned profiles (placeholder age removed, dates parsed, account age), written as a table."""
    c = Campaign.of(spark, data_dir)
    cols = ["account_id", "gender", "age", "credit_card_limit", "incomplete_profile",
            "registered_on", "account_age_days"]
    return c.save(c.profiles.select(*cols), "profiles_clean").select(*cols)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened event log, one row per raw row, written as a table.

    The kind stays a column of the files, so an empty one is read back as written. The write replaces
    the whole table, so a rerun after a stop leaves exactly one copy of each input row.
    """
    c = Campaign.of(spark, data_dir)
    cols = ["account_id", "event", "offer_id", "amount", "reward", "t"]
    return c.save(c.events, "events_flat").select(*cols)


def wave_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send wave: received rows, sends, repeated rows and customers with several offers.

    Fails the run when a customer gets two distinct offers in one wave.
    """
    return P.wave_validation(Campaign.of(spark, data_dir).raw_events)


# ----------------------------------------------------------------------------------------------
# Panel parts
# ----------------------------------------------------------------------------------------------


def offer_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every send of a catalogue offer with its terms and validity end."""
    return Campaign.of(spark, data_dir).sends.select(
        "account_id", "offer_id", "t_recv", "t_end", "offer_type", "min_value", "discount_value", "duration"
    )


def wave_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and wave: the offer sent, live earlier offers and the clean-control flag."""
    return Campaign.of(spark, data_dir).panel.select(
        "account_id", "wave", "offer_id", "W", "n_active_offers", "control_clean"
    )


def send_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send: first view and completion inside the validity window, flags and reward paid."""
    return Campaign.of(spark, data_dir).attribution.select(*P.ATTRIBUTION_COLUMNS)


def horizon_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and purchase counts after each wave over fixed horizons and the sent offer's window."""
    outcome = [f"{p}_h{h}" for h in D.HORIZONS for p in ("spend", "n_tx")]
    return Campaign.of(spark, data_dir).panel.select(
        "account_id", "wave", *outcome, "spend_window", "n_tx_window"
    )


def pre_wave_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time purchase history before each wave."""
    return Campaign.of(spark, data_dir).history.select(
        "account_id", "wave", "n_tx_pre", "spend_pre", "avg_ticket_pre", "active_days_pre", "recency_days"
    )


def pre_wave_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time offer history before each wave, with rates and the history flag."""
    return Campaign.of(spark, data_dir).history.select(
        "account_id",
        "wave",
        "n_received_pre",
        "n_viewed_pre",
        "n_completed_pre",
        "view_rate_pre",
        "comp_rate_pre",
        "has_history",
    )


def panel_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response and net-spend targets per customer and wave; writes the whole panel table."""
    c = Campaign.of(spark, data_dir)
    return _save_panel(c).select(
        "account_id", "wave", "W", "offer_type", "reward_paid", "y_response", "y_net_window", "y_net_h7"
    )


def build_modeling_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full panel from the raw inputs, written together with the cleaned catalogue."""
    c = Campaign.of(spark, data_dir)
    c.save(c.offers, "offers_clean")
    return _save_panel(c)


# ----------------------------------------------------------------------------------------------
# Modelling views of the panel
# ----------------------------------------------------------------------------------------------


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and clean controls by split (training waves or test waves) and arm."""
    panel = Campaign.of(spark, data_dir).panel
    return (
        panel.groupBy(X.split_label().alias("split"), "W")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("control_clean").cast("long").alias("n_clean_control"))
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready customer and offer features per panel row."""
    feats = X.with_model_features(Campaign.of(spark, data_dir).panel)
    return feats.select("account_id", "wave", *X.CUSTOMER_FEATURES, *X.OFFER_FEATURES)


def comparison_pool(spark: SparkSession, data_dir: str, isolated: bool = True) -> DataFrame:
    """Treated rows (without a live earlier offer when ``isolated``) plus clean controls."""
    panel = Campaign.of(spark, data_dir).panel
    treated = (F.col("W") == 1) & (F.col("n_active_offers") == 0) if isolated else F.col("W") == 1
    return panel.filter(treated | (F.col("control_clean") == 1)).select(
        "account_id", "wave", "W", "offer_type", "n_active_offers", "y_net_h7"
    )


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scoring row per customer: features at the earliest test wave."""
    c = Campaign.of(spark, data_dir)
    snap = X.customer_snapshot(X.with_model_features(c.panel), c.waves)
    return snap.select("account_id", "wave", "age_f", "limit_f", "n_tx_pre", "spend_pre", "recency_f", "n_received_pre")
