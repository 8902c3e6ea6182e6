"""Offer policy: uplift scores per customer and offer, best offer, caps, bands and projected value.

Scores are a long table ``(account_id, offer_id, offer_type, cate)``. Every policy and
evaluation step reads that table, so the same code runs on the stand-in segment scores and on
scores from the fitted models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.functions.columns import band_label, hash_uniform, ratio
from offerlift.operators.ordering import global_rank, qini_points, rank_bands, running_totals
from offerlift.session import broadcast_bounded, materialize, stored

Y = f"y_net_h{D.TARGET_HORIZON}"

# Customers whose choices are put in order together when an offer fills among them.
ALLOCATION_BUCKET = 100_000

OFFER_TERMS = ("offer_id", "offer_type", "min_value", "discount_value", "duration")


def age_band(col: str = "age") -> Column:
    """Right-closed age band label, ``missing`` for NULL or out of range."""
    return band_label(F.col(col), D.AGE_EDGES, D.AGE_LABELS, D.MISSING_BAND)


def catalogue_array(offers: DataFrame, cols: Sequence[str] = ("offer_id", "offer_type")) -> Column:
    """The catalogue as an array of structs in order of offer, which pairs a row with every offer."""
    return offers.select(F.sort_array(F.collect_list(F.struct(*cols)))).scalar()


# ----------------------------------------------------------------------------------------------
# Scores
# ----------------------------------------------------------------------------------------------


def segment_uplift_scores(
    pool: DataFrame,
    profiles: DataFrame,
    offers: DataFrame,
    train_waves: Sequence[float] = D.TRAIN_WAVES,
    y: str = Y,
) -> DataFrame:
    """Stand-in uplift score for every customer and catalogue offer, from training waves.

    Segment = (cleaned gender, age band). ``treated_mean`` is the mean outcome of the segment's
    treated training rows sent that offer, else of the segment's rows of the offer's type, else
    of all training rows of the type. ``control_mean`` is the segment's control mean, else the
    overall control mean. ``cate = treated_mean - control_mean``. Customers reach the
    segment tables through an equi-join on the segment; the tables have one row per segment
    and offer.
    """
    train = pool.filter(F.col("wave").isin(*[float(w) for w in train_waves])).withColumn("age_band", age_band())
    seg = ["gender", "age_band"]
    treated = train.filter(F.col("W") == 1)
    by_offer = treated.groupBy(*seg, "offer_id").agg(F.avg(y).alias("m_offer"))
    by_seg_type = treated.groupBy(*seg, "offer_type").agg(F.avg(y).alias("m_seg_type"))
    by_type = treated.groupBy("offer_type").agg(F.avg(y).alias("m_type"))
    control = train.filter(F.col("W") == 0)
    ctl_seg = control.groupBy(*seg).agg(F.avg(y).alias("m_ctl_seg"))
    ctl_all = control.select(F.avg(y)).scalar()

    customers = profiles.select("account_id", "gender", age_band().alias("age_band"))
    segments = customers.select(*seg).distinct()
    seg_offer = segments.select(*seg, F.explode(catalogue_array(offers)).alias("o")).select(
        *seg, F.col("o.offer_id").alias("offer_id"), F.col("o.offer_type").alias("offer_type")
    )
    table = (
        seg_offer.join(by_offer, [*seg, "offer_id"], "left")
        .join(by_seg_type, [*seg, "offer_type"], "left")
        .join(by_type, ["offer_type"], "left")
        .join(ctl_seg, seg, "left")
        .select(
            *seg,
            "offer_id",
            "offer_type",
            F.coalesce("m_offer", "m_seg_type", "m_type").alias("treated_mean"),
            F.coalesce(F.col("m_ctl_seg"), ctl_all).alias("control_mean"),
        )
        .withColumn("cate", F.col("treated_mean") - F.col("control_mean"))
    )
    # One row per segment and offer: a few hundred rows at most, computed once and checked before broadcasting.
    return customers.join(broadcast_bounded(materialize(table), 1_000_000), seg).select(
        "account_id", "offer_id", "offer_type", "treated_mean", "control_mean", "cate"
    )


# ----------------------------------------------------------------------------------------------
# Policy
# ----------------------------------------------------------------------------------------------


def best_offer_policy(scores: DataFrame, profiles: DataFrame, score_col: str = "cate") -> DataFrame:
    """Per customer: the offer with the largest non-NULL score (ties to the smallest offer_id),
    its type and score, and ``send`` when that score is above 0.
    """
    best = (
        scores.filter(F.col(score_col).isNotNull())
        .groupBy("account_id")
        .agg(
            F.min_by(
                F.struct(F.col("offer_id"), F.col("offer_type"), F.col(score_col).alias("s")),
                F.struct((-F.col(score_col)).alias("k"), F.col("offer_id")),
            ).alias("b")
        )
    )
    return (
        profiles.select("account_id")
        .join(best, "account_id", "left")
        .select(
            "account_id",
            F.col("b.offer_id").alias("best_offer_id"),
            F.col("b.offer_type").alias("best_type"),
            F.col("b.s").alias("best_cate"),
            F.coalesce(F.col("b.s") > 0, F.lit(False)).alias("send"),
        )
    )


def policy_summary(policy: DataFrame) -> DataFrame:
    """Customers per category ('none' or the best offer type) with shares of customers and sends."""
    category = F.when(F.col("send"), F.col("best_type")).otherwise(F.lit("none"))
    n_all = policy.select(F.count(F.lit(1))).scalar()
    n_sent = policy.select(F.count_if("send")).scalar()
    counts = policy.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "category",
        "n",
        ratio(F.col("n"), n_all).alias("share_of_customers"),
        F.when(F.col("category") != "none", ratio(F.col("n"), n_sent)).alias("share_of_sends"),
    )


def recommend_offers(requests: DataFrame, policy: DataFrame, offers: DataFrame) -> DataFrame:
    """For each distinct requested id: ``offer`` with its terms, ``no_offer``, or ``unknown``."""
    ids = requests.select("account_id").distinct()
    catalogue = broadcast_bounded(offers.select(*OFFER_TERMS), D.MAX_CATALOGUE_ROWS)
    best = policy.select("account_id", "send", "best_cate", F.col("best_offer_id").alias("offer_id"))
    chosen = best.join(catalogue, "offer_id", "left").select("account_id", "send", "best_cate", *OFFER_TERMS)
    joined = ids.join(chosen, "account_id", "left")
    status = (
        F.when(F.col("send").isNull(), F.lit("unknown"))
        .when(~F.col("send"), F.lit("no_offer"))
        .otherwise(F.lit("offer"))
    )
    sent = F.col("send") == F.lit(True)
    return joined.select(
        "account_id",
        status.alias("status"),
        *[F.when(sent, F.col(c)).alias(c) for c in OFFER_TERMS],
        F.when(sent, F.col("best_cate")).alias("expected_uplift"),
    )


def top_offers(policy: DataFrame, offers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recommended offer labels among sends (ties by label), with counts."""
    catalogue = broadcast_bounded(offers.select(*OFFER_TERMS), D.MAX_CATALOGUE_ROWS)
    label = F.format_string(
        "%s min=%.0f desc=%.0f dur=%.0f", F.col("offer_type"), F.col("min_value"), F.col("discount_value"), F.col("duration")
    )
    counts = (
        policy.filter(F.col("send"))
        .join(catalogue, policy["best_offer_id"] == catalogue["offer_id"])
        .groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per distinct offer label, so the top-k runs over a catalogue-sized table.
    top = counts.orderBy(F.col("n").desc(), F.col("label").asc()).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("label").asc())).alias("rank"), "label", "n")


# ----------------------------------------------------------------------------------------------
# Capped allocation
# ----------------------------------------------------------------------------------------------


def _first_fills(choices: DataFrame) -> dict[float, tuple[str, int]]:
    """For each cap share, the open offer that fills first and the position of its last taker.

    ``choices`` has one row per cap share and customer who takes something. Takers are counted per bucket of
    positions first; only the bucket in which an offer fills is then put in order.
    """
    groups = ["cap_share", "offer_id"]
    counts = choices.where("open").groupBy(*groups, "cap", "bucket").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*groups).orderBy("bucket"))
    filling = (
        counts.withColumn("upto", upto)
        .where((F.col("upto") >= F.col("cap")) & (F.col("upto") - F.col("n") < F.col("cap")))
        .select(*groups, "bucket", (F.col("cap") - F.col("upto") + F.col("n")).alias("needed"))
    )
    place = F.row_number().over(Window.partitionBy(*groups).orderBy("pos"))
    last = choices.join(filling, [*groups, "bucket"]).withColumn("place", place).where(F.col("place") == F.col("needed"))
    first = last.groupBy("cap_share").agg(F.min(F.struct("pos", "offer_id")).alias("fill"))
    return {row["cap_share"]: (row["fill"]["offer_id"], row["fill"]["pos"]) for row in first.collect()}


def capped_allocation(
    scores: DataFrame,
    profiles: DataFrame,
    cap_shares: Sequence[float] = (0.2,),
    score_col: str = "cate",
) -> DataFrame:
    """Greedy assignment with a cap per offer, for several cap shares at once.

    Sequential rule: customers in descending order of their largest score (ties by id) each
    take, among offers with a positive score and fewer than ``ceil(share * customers)`` takers
    so far, the one with the largest score (ties to the smallest offer_id).

    What a customer takes depends only on which offers filled before their position. So the state is
    one position for each full offer. A round lets all customers choose under the present state and finds
    the first offer to fill next; choices up to there are final. There is one round for each offer that
    fills, whatever the number of customers, and all shares run in the same rounds.
    Returns (cap_share, account_id, offer_id, cate), NULL offer for none.
    """
    spark = scores.sparkSession
    n_customers = profiles.count()
    caps = {float(s): math.ceil(float(s) * n_customers) for s in cap_shares}
    # A customer's options, best first; those without any never take a place.
    positive = scores.where(F.col(score_col) > 0)
    options = positive.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct((-F.col(score_col)).alias("k"), "offer_id"))).alias("options"))
    order = [F.col("options")[0]["k"].asc(), F.col("account_id").asc()]
    ranked = stored(global_rank(options, order, rank_col="pos").withColumn("bucket", F.floor(F.col("pos") / ALLOCATION_BUCKET)), "allocation-order")
    filled: dict[float, dict[str, int]] = {share: {} for share in caps}

    def choose() -> DataFrame:
        rows = [(share, cap, filled[share]) for share, cap in caps.items() if cap > 0]
        state = spark.createDataFrame(rows, "cap_share double, cap long, filled map<string, long>")
        at = lambda offer: F.element_at("filled", offer)
        free = F.get(F.filter("options", lambda o: F.coalesce(F.col("pos") <= at(o["offer_id"]), F.lit(True))), F.lit(0))
        asked = ranked.withColumn("cap_share", F.explode(F.array(*[F.lit(share) for share in caps])))
        taken = asked.join(F.broadcast(state), "cap_share").withColumn("taken", free).where("taken IS NOT NULL")  # a row per share
        offer = F.col("taken.offer_id")
        return taken.select("cap_share", "cap", "account_id", "pos", "bucket", offer.alias("offer_id"), (-F.col("taken.k")).alias("cate"), at(offer).isNull().alias("open"))

    while fills := _first_fills(choose()):
        for share, (offer_id, pos) in fills.items():
            filled[share][offer_id] = pos
    everyone = profiles.select("account_id", F.explode(F.array(*[F.lit(share) for share in caps])).alias("cap_share"))
    return everyone.join(choose().select("cap_share", "account_id", "offer_id", "cate"), ["cap_share", "account_id"], "left")


def cap_sensitivity(allocation: DataFrame) -> DataFrame:
    """Per cap share: sends, their total score, share of the uncapped value kept, top offer share."""
    sent = allocation.filter(F.col("offer_id").isNotNull())
    per_cap = allocation.groupBy("cap_share").agg(
        F.count("offer_id").alias("n_sends"), F.coalesce(F.sum("cate"), F.lit(0.0)).alias("total_value")
    )
    top = (
        sent.groupBy("cap_share", "offer_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("cap_share")
        .agg(F.max("_c").alias("_top"))
    )
    full = per_cap.filter(F.col("cap_share") == 1.0).select(F.max("total_value")).scalar()
    return (
        per_cap.join(top, "cap_share", "left")
        .withColumn("_full", full)
        .select(
            "cap_share",
            "n_sends",
            "total_value",
            F.when(F.col("_full") != 0, F.col("total_value") / F.col("_full")).alias("value_kept"),
            (F.coalesce(F.col("_top"), F.lit(0)) / F.greatest(F.col("n_sends"), F.lit(1))).alias("top_offer_share"),
        )
    )


# ----------------------------------------------------------------------------------------------
# Budget and send list
# ----------------------------------------------------------------------------------------------


def offer_costs(attribution: DataFrame, offers: DataFrame) -> DataFrame:
    """Expected coupon cost of sending each offer: the mean paid over its sends, else its full discount."""
    paid = attribution.groupBy("offer_id").agg(F.avg("reward_paid").alias("paid"))
    return offers.join(paid, "offer_id", "left").select("offer_id", F.round(F.coalesce("paid", "discount_value"), 2).alias("cost"))


def budget_allocation(policy: DataFrame, costs: DataFrame, budget: Decimal | float | None = None) -> DataFrame:
    """Customers the policy sends to, in order of uplift per cost, and whether the budget reaches them.

    Offers that cost nothing come first, by uplift. ``cum_cost`` is the cost up to and including the customer;
    ``funded`` says whether it is within ``budget``, by default half of the whole cost. Costs are
    summed as whole cents, so the sums are exact and a larger budget never drops anyone.
    """
    costs = broadcast_bounded(costs, D.MAX_CATALOGUE_ROWS)
    sent = policy.where("send").select("account_id", F.col("best_offer_id").alias("offer_id"), F.col("best_cate").alias("cate")).join(costs, "offer_id")
    free = F.col("cost") <= 0
    value = F.when(free, F.col("cate")).otherwise(F.col("cate") / F.col("cost"))
    order = [F.when(free, 0).otherwise(1).asc(), value.desc(), F.col("account_id").asc()]
    ranked = materialize(running_totals(sent, order, sums={"cents": F.round(F.col("cost") * 100).cast("long")}))
    if budget is None:
        limit = (ranked.agg(F.max_by("cents", "rank")).first()[0] or 0) // 2
    else:
        limit = math.floor(Decimal(str(budget)) * 100)
    return ranked.select(
        "account_id", "offer_id", "cate", "cost", "rank", (F.col("cents") / 100).alias("cum_cost"), (F.col("cents") <= limit).alias("funded")
    )


def send_list(policy: DataFrame, campaign_day: int, holdout_share: float = 0.25, seed: int = D.BOOTSTRAP_SEED) -> DataFrame:
    """The policy as a list for one campaign, with a random group that is sent nothing.

    The group depends only on the customer's id and ``seed``, so a repeated run holds back the same customers.
    """
    held = hash_uniform(F.col("account_id"), F.lit(seed)) < holdout_share
    listed = policy.withColumns({"campaign_day": F.lit(campaign_day).cast("long"), "arm": F.when(held, "holdout").otherwise("policy")})
    return listed.select(
        "account_id", "campaign_day", "arm", "best_offer_id", "best_type", "best_cate", (F.col("send") & ~held).alias("send")
    )


# ----------------------------------------------------------------------------------------------
# Evaluation on test rows
# ----------------------------------------------------------------------------------------------


def test_rows(panel: DataFrame, train_waves: Sequence[float] = D.TRAIN_WAVES) -> DataFrame:
    """Panel rows of test waves that are treated or clean controls."""
    return panel.filter(
        ~F.col("wave").isin(*[float(w) for w in train_waves]) & ((F.col("W") == 1) | (F.col("control_clean") == 1))
    )


def uplift_by_band(rows: DataFrame, customer_score: DataFrame, score_col: str, k: int = 5, y: str = Y) -> DataFrame:
    """Realised uplift of test rows in ``k`` rank bands of their customer's score, band 1 highest.

    ``rows`` carry W and the outcome; ``customer_score`` is one row per customer with
    ``score_col``. Rows are ordered by score descending, ties by account_id then wave.
    """
    scored = rows.select("account_id", "wave", "W", y).join(customer_score.select("account_id", score_col), "account_id")
    banded = rank_bands(
        scored, [F.col(score_col).desc_nulls_last(), F.col("account_id").asc(), F.col("wave").asc()], k=k
    )
    return banded.groupBy("band").agg(
        F.count_if(F.col("W") == 1).alias("n_treated"),
        F.count_if(F.col("W") == 0).alias("n_control"),
        F.avg(score_col).alias("mean_score"),
        (F.avg(F.when(F.col("W") == 1, F.col(y))) - F.avg(F.when(F.col("W") == 0, F.col(y)))).alias("uplift"),
    )


def segment_qini(rows: DataFrame, scores: DataFrame, y: str = Y) -> DataFrame:
    """Qini points per offer type: treated rows scored by their sent offer, clean controls by the
    customer's mean score over the type's offers.
    """
    sent_score = scores.select("account_id", "offer_id", F.col("cate").alias("_s"))
    treated = rows.filter(F.col("W") == 1).join(sent_score, ["account_id", "offer_id"], "left").select(
        "offer_type", "account_id", "wave", y, "_s", F.lit(True).alias("_t")
    )
    type_mean = scores.groupBy("account_id", "offer_type").agg(F.avg("cate").alias("_s"))
    types = treated.select("offer_type").distinct()
    controls = (
        rows.filter(F.col("W") == 0)
        .select("account_id", "wave", y)
        .join(type_mean, "account_id")
        .join(types, "offer_type", "left_semi")
        .select("offer_type", "account_id", "wave", y, "_s", F.lit(False).alias("_t"))
    )
    both = treated.unionByName(controls)
    return qini_points(both, F.col("_s"), y, F.col("_t"), groups=("offer_type",))


def reallocation_gain(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """On treated rows: score of the offer sent, of the best offer, their gap, share already best."""
    sent = rows.filter(F.col("W") == 1).select("account_id", "offer_id").join(
        scores.select("account_id", "offer_id", F.col("cate").alias("sent")), ["account_id", "offer_id"]
    )
    best = scores.groupBy("account_id").agg(F.max("cate").alias("best"))
    joined = sent.join(best, "account_id")
    optimal = F.abs(F.col("best") - F.col("sent")) <= F.lit(1e-6) + F.lit(1e-5) * F.abs(F.col("sent"))
    return joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("sent").alias("mean_sent"),
        F.avg("best").alias("mean_best"),
        F.avg(F.col("best") - F.col("sent")).alias("mean_gap"),
        F.avg(optimal.cast("double")).alias("share_optimal"),
        F.avg(F.greatest(F.col("best"), F.lit(0.0))).alias("mean_best_positive"),
    )


def policy_value(
    band_rows_uplift: DataFrame, policy: DataFrame, gain: DataFrame, realloc: DataFrame, population: float = 1e6
) -> DataFrame:
    """Projected value for ``population`` sends: send-all, mix only, floor and ceiling.

    ``u`` is the realised uplift of the banded test rows, ``f`` the share the policy sends, ``g``
    the mix-shift gain, ``s`` and ``b`` the mean sent and mean positive best scores. The
    ceiling applies the no-send cut twice (through ``f`` and through ``max(best, 0)``).
    """
    f = policy.select(F.avg(F.col("send").cast("double"))).scalar()
    g = gain.select(F.max("gain")).scalar()
    s = realloc.select(F.max("mean_sent")).scalar()
    b = realloc.select(F.max("mean_best_positive")).scalar()
    P = F.lit(float(population))
    return (
        band_rows_uplift.select("u", f.alias("f"), g.alias("g"), s.alias("s"), b.alias("b"))
        .select(
            "u",
            "f",
            "g",
            (P * F.col("u")).alias("value_send_all"),
            (P * F.col("u") * (1 + F.col("g"))).alias("value_mix_only"),
            (P * F.col("f") * F.col("u") * (1 + F.col("g"))).alias("value_floor"),
            (P * F.col("f") * F.col("u") * F.col("b") / F.greatest(F.col("s"), F.lit(1e-9))).alias("value_ceiling"),
        )
    )
