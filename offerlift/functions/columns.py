"""Small column expressions used across the library.

Everything here compiles to built-in Spark expressions, so it stays inside whole-stage code
generation; nothing calls back into Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_offer_id(value: Column | str = "value") -> Column:
    """Offer named by an event payload.

    Received and viewed events carry the id under the key ``offer id`` (with a space);
    completed events, and some viewed ones, under ``offer_id``. An empty ``offer id`` counts
    as missing. Ids are kept exactly as written.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.nullif(v.getField("offer id"), F.lit("")), v.getField("offer_id"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def band_label(col: Column, edges: Sequence[float], labels: Sequence[str], missing: str | None) -> Column:
    """Right-closed bands ``(edges[i], edges[i+1]]`` labelled ``labels[i]``.

    Values outside ``(edges[0], edges[-1]]`` and NULLs get ``missing``.
    """
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(missing))


def rank_band(r: Column, n: Column, k: int) -> Column:
    """Equal-frequency band of rank ``r`` (1-based) among ``n`` rows, in ``1..k``.

    ``max(1, ceil((r - 1) * k / (n - 1)))``, with a single row in band 1. This cuts the unique
    ranks the way a quantile cut of ranks does, which differs from ``ntile``.
    """
    r = r.cast("long")
    n = n.cast("long")
    return (
        F.when(n <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.ceil(((r - 1) * k) / (n - 1)).cast("int")))
        .cast("int")
    )


def hash_uniform(*cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a 64-bit hash of ``cols``."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def _poisson_one_cdf(max_k: int = 12) -> list[float]:
    cdf, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_k + 1):
        if k > 0:
            term /= k
        total += term
        cdf.append(total)
    return cdf


_POISSON_ONE_CDF = _poisson_one_cdf()


def poisson_one(u: Column) -> Column:
    """Poisson(1) count by inverse CDF of a uniform draw ``u`` (bootstrap weights)."""
    expr = None
    for k, c in enumerate(_POISSON_ONE_CDF):
        cond = u < F.lit(c)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(_POISSON_ONE_CDF))).cast("int")
