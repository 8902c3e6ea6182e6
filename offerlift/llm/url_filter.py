"""URL filter by host reputation, with empirical-Bayes shrinkage, in built-in functions only.

Labelled pages give each host a count of bad and good outcomes. A host's share of bad pages is
shrunk towards that of its registered domain, the domain's towards its public suffix, and the
suffix's towards all pages. Each level is beta-binomial: the prior of a group is a beta
distribution around its parent's estimate, and how strong it is follows from how much the groups
of that level differ. A host is blocked when a lower bound of its share of bad pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlift.session import stored

SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")
# What a page holds besides its own text: code, menus, headings (they often repeat the text) and comments.
AROUND_TEXT = r"(?is)<(head|script|style|nav|header|footer|h[1-6])\b.*?</\1\s*>|<!--.*?-->"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null and for a text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    return lower_ascii(host), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers the host or a parent of it, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def host_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host.

    The suffix is the last label, or the last two where a country's domain has a general second
    level (``co.uk``). The registered domain is one label more.
    """
    labels = F.split(host, r"\.")
    double = F.length(F.element_at(labels, -1)).eqNullSafe(2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    last = [F.substring_index(host, ".", -n) for n in (1, 2, 3)]
    return F.when(double, last[2]).otherwise(last[1]), F.when(double, last[1]).otherwise(last[0])


def with_poor_text(
    pages: DataFrame,
    html_column: str = "html",
    into: str = "poor_text",
    least_letters: int = 100,
    letter_share: float = 0.8,
    repeated_share: float = 0.3,
) -> DataFrame:
    """Replace each page's HTML by whether its text is poor; null where there is no HTML.

    A text is poor if it has fewer than ``least_letters`` letters, if letters are less than
    ``letter_share`` of it (white space aside), or if more than ``repeated_share`` of it repeats earlier
    parts of the page word for word. Letters of all scripts count alike. Other columns pass through.
    """
    others = [c for c in pages.columns if c not in (html_column, into)]
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("row")
    text = F.regexp_replace(F.regexp_replace(f"`{html_column}`", AROUND_TEXT, " "), r"\s+", "")
    parts = pages.select(row, F.split(text, "<[^<>]*>").alias("parts"))
    texts = parts.select("row", F.array_join("parts", "").alias("text"), F.length(F.array_join(F.array_distinct("parts"), "")).alias("distinct"))
    counted = texts.select("row", "distinct", F.length("text").alias("solid"), F.length(F.regexp_replace("text", r"[^\p{L}\p{M}]+", "")).alias("letters"))
    poor = (
        (F.col("letters") < least_letters)
        | (F.col("letters") < letter_share * F.col("solid"))
        | (F.col("distinct") < (1 - repeated_share) * F.col("solid"))
    )
    return counted.select(*(F.col(f"row.`{c}`") for c in others), poor.alias(into))


def prior_strength(groups: DataFrame) -> float:
    """How many pages the parent's estimate is worth, by the method of moments.

    ``groups`` has ``bad``, ``pages`` and the parent's estimate ``prior``. The more the groups'
    shares differ from their parents' beyond chance, the less the prior counts.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    row = groups.where("pages > 0").agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2)).alias("spread"),
        F.sum(chance).alias("expected"),
        F.sum(chance * (F.col("pages") - 1)).alias("more"),
    ).first()
    if not row["more"]:
        return 1.0
    overlap = min(max((row["spread"] - row["expected"]) / row["more"], 0.001), 0.5)
    return 1 / overlap - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """Estimated share of bad pages for each ``host``, with its standard deviation.

    ``pages`` has ``host`` and ``bad`` (true, false, or null where there is no label). Hosts without
    labelled pages get their domain's estimate. Returns ``host``, ``bad_share``, ``deviation``.
    """
    domain, suffix = host_levels(F.col("host"))
    hosts = pages.groupBy("host").agg(F.count_if("bad").alias("bad"), F.count("bad").alias("pages"))
    hosts = stored(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "pages"), "url-hosts")
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    parent = ((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)

    estimates = None
    for depth, level in enumerate(LEVELS):
        keys = LEVELS[: depth + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        if estimates is None:
            groups = groups.withColumns({"prior": F.lit(parent), "prior_deviation": F.lit(0.0)})
        else:
            above = estimates.select(*LEVELS[:depth], F.col("bad_share").alias("prior"), F.col("deviation").alias("prior_deviation"))
            groups = groups.join(above, list(LEVELS[:depth]))
        groups = stored(groups, f"url-{level}")
        strength = prior_strength(groups)
        a = F.col("bad") + strength * F.col("prior")
        n = F.col("pages") + F.lit(strength)
        # A parent's own doubt is passed on as far as its estimate counts.
        variance = a / n * (1 - a / n) / (n + 1) + F.pow(strength / n * F.col("prior_deviation"), 2)
        estimates = groups.select(*keys, (a / n).alias("bad_share"), F.sqrt(variance).alias("deviation"))
    return estimates.select("host", "bad_share", "deviation")


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    url_column: str = "url",
    bad: Column | None = None,
    share: float = 0.5,
    deviations: float = 2.0,
) -> DataFrame:
    """Allow or block every page by the longest fitting rule, or else by its host's reputation.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. ``bad`` labels pages (true, false or null) by
    something seen on the pages themselves, such as ``with_poor_text``. By default the pages that a
    rule covers are the labelled ones, and reputation only carries the rules on to their
    neighbours. A page without a rule is blocked
    when its host's share of bad pages, less ``deviations`` standard deviations, is over ``share``.

    Returns the input rows with ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and
    ``bad_share_bound``; input columns of those names are replaced, all others pass through. Null
    urls and those without ``://`` have an empty host and path, and share one reputation. Repeated
    rows are judged one by one and count one by one. An empty table gives an empty result.
    """
    host, path = url_parts(F.col(f"`{url_column}`"))
    added = ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound")
    kept = [c for c in pages.columns if c not in added]
    judged = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        host.alias("host"),
        path.alias("path"),
        (F.lit(None).cast("boolean") if bad is None else bad).alias("label"),
    )
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.when(F.col("rule").isin(*(r for r, v in rules.items() if v == "block")), "block").when(F.col("rule").isNotNull(), "allow")
    judged = judged.withColumn("by_rule", by_rule)
    labelled = judged.select("host", (F.col("by_rule") == "block" if bad is None else F.col("label")).alias("bad"))
    found = judged.join(host_reputation(labelled), "host", "left")
    bound = F.col("bad_share") - deviations * F.col("deviation")
    by_host = F.when(bound > share, "block").otherwise("allow")
    return found.select(
        *(F.col(f"row.`{c}`") for c in kept),
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", by_host).alias("verdict"),
        "bad_share",
        bound.alias("bad_share_bound"),
    )
