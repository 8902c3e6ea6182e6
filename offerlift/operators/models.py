"""Forest models of net spend and of offer response, the scores they give and how good those are.

All models are random forests: their trees are independent, so the cluster grows them side by side
over the distributed rows. A forest on a 0/1 label splits as a Gini classifier does, and its
predictions are probabilities, so responses need no learner of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.functions.columns import ratio
from offerlift.operators.features import CUSTOMER_FEATURES, OFFER_FEATURES
from offerlift.operators.ordering import qini_points, rank_bands, running_totals
from offerlift.operators.policy import Y, best_offer_policy, catalogue_array, uplift_by_band
from offerlift.session import stored

ALL_FEATURES = (*CUSTOMER_FEATURES, *OFFER_FEATURES)
RESPONSE_TYPES = ("bogo", "discount")


def feature_vector(features: Sequence[str]) -> Column:
    """The features as one vector; a missing value becomes -1, which no known value takes."""
    return array_to_vector(F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(-1.0)) for f in features]))


def fit_forest(rows: DataFrame, features: Sequence[str], label: str, settings: dict = D.FOREST) -> RandomForestRegressionModel:
    """Fit ``label`` on all rows that have one. Without any such row the fit fails.

    Every row keeps its place in each tree from one level to the next, so no level walks the trees from their
    roots again. The trees are the same as without that.
    """
    data = rows.where(F.col(label).isNotNull()).select(feature_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    return RandomForestRegressor(cacheNodeIds=True, **settings).fit(data)


def predict(rows: DataFrame, model: RandomForestRegressionModel | None, features: Sequence[str], into: str) -> DataFrame:
    """Add the model's prediction as column ``into``; NULL where there is no model."""
    if model is None:
        return rows.withColumn(into, F.lit(None).cast("double"))
    scored = model.transform(rows.withColumn("features", feature_vector(features)))
    return scored.withColumnRenamed("prediction", into).drop("features")


# ----------------------------------------------------------------------------------------------
# Uplift
# ----------------------------------------------------------------------------------------------


def fit_uplift(train: DataFrame, y: str = Y, settings: dict = D.FOREST) -> dict[str, RandomForestRegressionModel]:
    """One model of net spend without an offer, under ``control``, and one per offer type sent.

    The control model learns from clean controls and customer features; without such rows there is none. A
    type's model learns from all rows sent that type, overlapped or not, and sees the offer's terms as well.
    """
    controls = train.where("control_clean = 1")
    models = {"control": fit_forest(controls, CUSTOMER_FEATURES, y, settings)} if controls.limit(1).count() else {}
    sent = train.where("W = 1")
    for row in sent.select("offer_type").where("offer_type IS NOT NULL").distinct().collect():
        of_type = sent.where(F.col("offer_type") == row["offer_type"])
        models[f"sent_{row['offer_type']}"] = fit_forest(of_type, ALL_FEATURES, y, settings)
    return models


def offer_types(models: dict[str, RandomForestRegressionModel]) -> list[str]:
    return sorted(name.removeprefix("sent_") for name in models if name.startswith("sent_"))


def uplift_scores(snapshot: DataFrame, offers: DataFrame, models: dict[str, RandomForestRegressionModel]) -> DataFrame:
    """Every customer of ``snapshot`` with every offer: spend without it, with it, and the difference.

    Offers of a type that was never sent in training have no model, so their score is NULL. Customers are described
    and their spend without an offer is predicted once for all types.
    """
    customers = predict(snapshot.select("account_id", *CUSTOMER_FEATURES), models.get("control"), CUSTOMER_FEATURES, "base")
    customers = stored(customers, "base-spend")
    types = offer_types(models)
    known = F.coalesce(F.col("offer_type").isin(*types), F.lit(False))
    parts = [(offers.where(F.col("offer_type") == t), models[f"sent_{t}"]) for t in types] + [(offers.where(~known), None)]
    scored = None
    for catalogue, model in parts:
        terms = catalogue_array(catalogue, ("offer_id", "offer_type", *OFFER_FEATURES))
        pairs = customers.select("*", F.inline(terms))
        part = predict(pairs, model, ALL_FEATURES, "treated").select("account_id", "offer_id", "offer_type", "base", "treated")
        scored = part if scored is None else scored.unionByName(part)
    return scored.withColumn("cate", F.col("treated") - F.col("base"))


def qini_by_type(rows: DataFrame, offers: DataFrame, models: dict[str, RandomForestRegressionModel], y: str = Y, seed: int = D.BOOTSTRAP_SEED) -> DataFrame:
    """Qini curves on test rows: the learned score, a random order, and the straight line to the same end.

    Treated rows are scored with the terms of their own offer, clean controls with the mean terms of the type.
    """
    base = predict(rows, models.get("control"), CUSTOMER_FEATURES, "base")
    scored = None
    for offer_type in offer_types(models):
        means = offers.where(F.col("offer_type") == offer_type).agg(*[F.avg(f).alias(f) for f in OFFER_FEATURES])
        treated = base.where((F.col("W") == 1) & (F.col("offer_type") == offer_type))
        treated = treated.withColumns({f: F.col(f).cast("double") for f in OFFER_FEATURES})
        controls = base.where("control_clean = 1").withColumns({f: means.select(f).scalar() for f in OFFER_FEATURES})
        both = predict(treated.unionByName(controls), models[f"sent_{offer_type}"], ALL_FEATURES, "treated")
        part = both.select(
            F.lit(offer_type).alias("offer_type"), "account_id", "wave", y, (F.col("W") == 1).alias("sent"), (F.col("treated") - F.col("base")).alias("score")
        )
        scored = part if scored is None else scored.unionByName(part)
    scored = stored(scored, "qini-scores")  # both orders below read it
    curve = lambda score: qini_points(scored, score, y, F.col("sent"), groups=("offer_type",))
    model = curve(F.col("score"))
    shuffled = curve(F.xxhash64("account_id", "wave", F.lit(seed)))
    ends = model.groupBy("offer_type").agg(F.max_by("qini", "k").alias("end"))
    line = model.select("offer_type", "k", "x").join(ends, "offer_type").select("offer_type", "k", "x", (F.col("x") * F.col("end")).alias("qini"))
    named = [df.withColumn("curve", F.lit(name)) for name, df in (("model", model), ("random", shuffled), ("baseline", line))]
    return named[0].unionByName(named[1]).unionByName(named[2]).select("offer_type", "curve", "k", "x", "qini")


def baseline_ablation(rows: DataFrame, scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Banded uplift and share sent nothing, by the uplift score and by predicted spend alone."""
    parts = []
    for name, column in (("uplift", "cate"), ("treated_only", "treated")):
        policy = stored(best_offer_policy(scores, profiles, column), "policy")
        unsent = policy.select(F.avg((~F.col("send")).cast("double"))).scalar()
        bands = uplift_by_band(rows, policy, "best_cate")
        parts.append(bands.select(F.lit(name).alias("score"), "band", "n_treated", "n_control", "uplift", unsent.alias("no_send_share")))
    return parts[0].unionByName(parts[1])


def ate_adjusted(pool: DataFrame, y: str = Y) -> DataFrame:
    """Effect of sending, raw and after taking out what customer features alone predict."""
    scored = predict(pool, fit_forest(pool, CUSTOMER_FEATURES, y), CUSTOMER_FEATURES, "expected")
    gap = lambda value: F.avg(F.when(F.col("W") == 1, value)) - F.avg(F.when(F.col("W") == 0, value))
    return scored.agg(
        F.count_if(F.col("W") == 1).alias("n_treated"),
        F.count_if(F.col("W") == 0).alias("n_control"),
        gap(F.col(y)).alias("ate_raw"),
        gap(F.col(y) - F.col("expected")).alias("ate_adjusted"),
    )


# ----------------------------------------------------------------------------------------------
# Response
# ----------------------------------------------------------------------------------------------


def response_rows(features: DataFrame) -> DataFrame:
    """Rows that were sent an offer which can be redeemed."""
    return features.where((F.col("W") == 1) & F.col("offer_type").isin(*RESPONSE_TYPES))


def ranking_metrics(predictions: DataFrame, label: str = "y_response", score: str = "p") -> DataFrame:
    """Area under the ROC curve, ties counted half, and average precision; NULL if a class is absent.

    Rows are first counted per distinct score, so ties cost nothing and only those counts are put in order.
    """
    counts = predictions.groupBy(F.col(score).alias("s")).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    run = running_totals(counts, [F.col("s").desc()], sums={"pos_so_far": F.col("pos"), "neg_so_far": F.col("neg")})
    pos, neg = F.sum("pos"), F.sum("neg")
    precision = F.col("pos_so_far") / (F.col("pos_so_far") + F.col("neg_so_far"))
    both = (pos > 0) & (neg > 0)
    return run.agg(
        F.coalesce(pos + neg, F.lit(0)).cast("long").alias("n"),
        F.coalesce(pos, F.lit(0)).cast("long").alias("n_positive"),
        F.when(both, F.sum(F.col("neg") * (F.col("pos_so_far") - F.col("pos") / 2)) / (pos.cast("double") * neg)).alias("roc_auc"),
        F.when(both, F.sum(F.col("pos") * precision) / pos).alias("average_precision"),
    )


def calibration_table(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Mean prediction and observed rate in right-closed probability bins of equal width; 0 is in the first."""
    number = F.greatest(F.ceil(F.col("p") * bins), F.lit(1)).cast("int")
    return predictions.groupBy(number.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg(F.col("y_response").cast("double")).alias("observed_rate")
    )


def top_features(model: RandomForestRegressionModel, features: Sequence[str] = ALL_FEATURES, k: int = 10) -> list[tuple[int, str, float]]:
    """Rank, name and share of the ``k`` most important features, ties by name."""
    shares = zip(features, model.featureImportances.toArray().tolist())
    return [(i, name, share) for i, (name, share) in enumerate(sorted(shares, key=lambda f: (-f[1], f[0]))[:k], 1)]


def sample_sizes(rows: DataFrame) -> DataFrame:
    """Rows and response rate of the training and the test waves."""
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"), ratio(F.sum("y_response"), F.count("y_response")).alias("base_rate"))


# ----------------------------------------------------------------------------------------------
# Backtest
# ----------------------------------------------------------------------------------------------


def known_before(trials: DataFrame, wave: float, horizon: int = D.TARGET_HORIZON) -> DataFrame:
    """Trials whose outcome was complete before ``wave``, with redemptions from then on taken out again."""
    past = trials.where(F.col("wave") + horizon < wave)
    redeemed = F.coalesce(F.col("first_comp") < wave, F.lit(False))
    paid = F.when(redeemed, F.col("reward_paid")).otherwise(0.0)
    answered = F.when(redeemed, F.col("view_before_comp")).when(F.col("W") == 1, 0)
    return past.withColumns({"reward_paid": paid, "view_before_comp": answered, Y: F.col("spend") - paid})


def backtest_wave(trials: DataFrame, customers: DataFrame, offers: DataFrame, wave: float, settings: dict = D.FOREST) -> tuple | None:
    """How models fitted on what was known before ``wave`` predict it; None if no earlier wave was complete.

    Returns wave, training rows, sends and controls at the wave, observed rate, mean prediction and area
    under the ROC curve of responses, and net spend that sending caused in the first and last of five
    bands by the customer's best uplift score. What cannot be told is None.
    """
    past = stored(known_before(trials, wave), "known-before")
    n_train = past.count()
    if not n_train:
        return None
    present = trials.where(F.col("wave") == wave)
    arms = present.agg(F.count_if(F.col("W") == 1), F.count_if(F.col("W") == 0)).first()

    asked, answered = (rows.where(F.col("offer_type").isin(*RESPONSE_TYPES)) for rows in (present, past))
    response = fit_forest(answered, ALL_FEATURES, "view_before_comp", settings) if answered.limit(1).count() else None
    predicted = stored(predict(asked, response, ALL_FEATURES, "p").select("view_before_comp", "p"), "predicted")
    rates = predicted.agg(F.avg("view_before_comp"), F.avg("p")).first()
    auc = ranking_metrics(predicted, "view_before_comp").first()["roc_auc"] if response else None

    scores = uplift_scores(customers.where(F.col("wave") == wave), offers, fit_uplift(past, settings=settings))
    best = scores.groupBy("account_id").agg(F.max("cate").alias("best"))
    scored = present.select("account_id", "offer_id", "W", Y).join(best.where("best IS NOT NULL"), "account_id")
    banded = rank_bands(scored, [F.col("best").desc(), F.col("account_id").asc(), F.col("offer_id").asc()])
    gap = F.avg(F.when(F.col("W") == 1, F.col(Y))) - F.avg(F.when(F.col("W") == 0, F.col(Y)))
    bands = {row["band"]: row["gap"] for row in banded.groupBy("band").agg(gap.alias("gap")).collect()}
    return (wave, n_train, *arms, *rates, auc, bands.get(1), bands.get(5))
