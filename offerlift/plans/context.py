"""One data folder's inputs and the tables derived from them.

Jobs share the cleaned inputs, the log gathered by customer, the sends with their outcomes and the
customer-by-wave panel. These derived tables are computed once, stored in the shared checkpoint
folder, and used again for as long as the folder's files stay the same.
"""

from __future__ import annotations

import hashlib
from functools import cached_property
from threading import RLock

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from offerlift.operators import campaign as C
from offerlift.operators import effects as E
from offerlift.operators import models as M
from offerlift.operators import panel as P
from offerlift.operators import policy as Pol
from offerlift.operators.features import customer_snapshot, split_label, with_model_features
from offerlift.operators.prepare import clean_profiles, encode_channels, flatten_payload
from offerlift.session import files_state, stored
from offerlift.sources.readers import read_events, read_offers, read_profiles
from offerlift.sources.store import mark_complete, new_version, save_parquet

OFFERS_TABLE = "offer_catalog"
PROFILES_TABLE = "profiles"
EVENTS_TABLE = "customer_events"

_CACHE: dict[tuple[str, str], "Campaign"] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def output_root(spark: SparkSession) -> str:
    """Folder for the tables jobs write: ``offerlift`` inside the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/offerlift"


class shared_table(cached_property):
    """A cached property that is computed once, also when several threads ask for it at the same time."""

    def __get__(self, campaign, owner=None):
        if campaign is None:
            return self
        with campaign.locks.setdefault(self.attrname, RLock()):
            return super().__get__(campaign, owner)


class Campaign:
    """Inputs of one data folder, with lazily built and shared derived tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.state: tuple = ()
        self.locks: dict[str, RLock] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Campaign":
        key = (spark.sparkContext.applicationId, data_dir)
        state = tuple(files_state(spark, table_path(data_dir, t)) for t in (OFFERS_TABLE, PROFILES_TABLE, EVENTS_TABLE))
        found = _CACHE.get(key)
        if found is None or found.spark is not spark or found.state != state:
            found = _CACHE[key] = cls(spark, data_dir)
            found.state = state
        return found

    # outputs ------------------------------------------------------------------------------
    @cached_property
    def label(self) -> str:
        """Short name of the data folder, different for folders of the same name elsewhere."""
        folder = self.data_dir.rstrip("/")
        name = "".join(x if x.isalnum() else "_" for x in folder.rsplit("/", 1)[-1])
        return f"{name}_{hashlib.sha256(folder.encode()).hexdigest()[:8]}"

    def output(self, name: str) -> str:
        """Where jobs on this data folder keep the versions of their table ``name``."""
        return f"{output_root(self.spark)}/{self.label}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the newest version of the table ``name`` and return it as written."""
        return self.spark.read.parquet(save_parquet(df, self.output(name)))

    # raw inputs ---------------------------------------------------------------------------
    @cached_property
    def raw_offers(self) -> DataFrame:
        return read_offers(self.spark, table_path(self.data_dir, OFFERS_TABLE))

    @cached_property
    def raw_profiles(self) -> DataFrame:
        return read_profiles(self.spark, table_path(self.data_dir, PROFILES_TABLE))

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_events(self.spark, table_path(self.data_dir, EVENTS_TABLE))

    # cleaned inputs -----------------------------------------------------------------------
    @cached_property
    def offers(self) -> DataFrame:
        return encode_channels(self.raw_offers)

    @cached_property
    def profiles(self) -> DataFrame:
        return clean_profiles(self.raw_profiles)

    @cached_property
    def events(self) -> DataFrame:
        return flatten_payload(self.raw_events)

    # the log, gathered by customer and stored once for all tables derived from it
    @shared_table
    def logs(self) -> DataFrame:
        purchases, contacts = P.transaction_points(self.events), P.offer_contacts(self.events)
        return stored(P.customer_logs(self.profiles, purchases, contacts, self.offers), "logs")

    @shared_table
    def waves(self) -> list[float]:
        return P.collect_waves(self.logs)

    # derived tables -----------------------------------------------------------------------
    @cached_property
    def sends(self) -> DataFrame:
        return P.offer_sends(self.logs, self.offers)

    @cached_property
    def cells(self) -> DataFrame:
        """One row per customer and wave: offers sent then, offers still live and the spend over the next 7 days."""
        return P.wave_cells(self.logs, self.waves)

    @shared_table
    def panel(self) -> DataFrame:
        return stored(P.panel_from_logs(self.offers, self.logs, self.waves), "panel")

    @shared_table
    def attribution(self) -> DataFrame:
        """One row per send, also where a customer got several offers in one wave."""
        return stored(P.send_attribution(self.logs, self.offers), "attribution")

    @shared_table
    def summary(self) -> DataFrame:
        """Whole-period behaviour, one row per customer, for all reports on segments of customers."""
        return stored(C.customer_summary(self.profiles, self.events, self.attribution), "customer-summary")

    @cached_property
    def grid(self) -> DataFrame:
        """Every customer with a profile at every wave, with all that the log says about the customer."""
        return P.customers_at_waves(self.logs, self.waves)

    @cached_property
    def history(self) -> DataFrame:
        """Purchases and offers before each wave, one row per customer and wave."""
        return P.with_history(self.grid)

    # stand-in scores ----------------------------------------------------------------------
    @shared_table
    def segment_scores(self) -> DataFrame:
        """Every customer with every offer, scored by the customer's segment."""
        return Pol.segment_uplift_scores(E.comparison_pool(self.panel), self.profiles, self.offers)

    @shared_table
    def segment_policy(self) -> DataFrame:
        """The best offer for every customer by those scores, stored for all jobs that read it."""
        return stored(Pol.best_offer_policy(self.segment_scores, self.profiles), "segment-policy")

    # models -------------------------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return with_model_features(self.panel)

    def save_models(self, models: dict[str, RandomForestRegressionModel], name: str) -> None:
        """Keep fitted models as the newest version of ``models/<name>``, each under its own name."""
        version = new_version(self.output(f"models/{name}"))
        for part, model in models.items():
            model.save(f"{version}/{part}")
        mark_complete(self.spark, version)

    @shared_table
    def uplift_models(self) -> dict[str, RandomForestRegressionModel]:
        """Models of net spend without and with each type of offer, saved under the warehouse."""
        models = M.fit_uplift(self.features.where(split_label() == "train"))
        self.save_models(models, "uplift")
        return models

    @shared_table
    def uplift_scores(self) -> DataFrame:
        """Every customer with every offer, scored once by the uplift models for all jobs that rank by it."""
        snapshot = customer_snapshot(self.features, self.waves)
        return stored(M.uplift_scores(snapshot, self.offers, self.uplift_models), "uplift-scores")

    @shared_table
    def response_model(self) -> RandomForestRegressionModel:
        """Model of redemptions after a view, saved with the sizes and base rates of its samples."""
        rows = M.response_rows(self.features).withColumn("split", split_label())
        model = M.fit_forest(rows.where("split = 'train'"), M.ALL_FEATURES, "y_response")
        self.save_models({"response": model}, "response")
        self.save(M.sample_sizes(rows), "response_samples")
        return model
