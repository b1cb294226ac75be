"""Judge pages by fixed rules and by the reputation of their host.

A host's share of bad pages is estimated by empirical Bayes: each level (all pages, suffix,
registered domain, host) gives the next its beta prior, whose strength is fitted to how much the
groups of that level differ.  Hosts with few known pages stay close to their domain; a host is
blocked only if even a low bound of its posterior is too high, in itself or next to all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import stored

# Blocked if the bad share exceeds this with about 95% probability.
MOST_BAD = 0.2
# Where bad pages are rare, a host is blocked if it has this many times the bad share of all pages, as surely.
STANDS_OUT = 2.0
BOUND_DEVIATIONS = 1.645
# Limits of a prior's strength, in pages.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
# Labels that form a suffix together with a two-letter country domain, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def with_levels(df: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and its public ``suffix`` to rows with a ``host``."""
    labels = F.split("host", r"\.")
    double = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SECOND_LEVEL)

    def last(n: int) -> Column:
        return F.when(double, F.substring_index("host", ".", -n - 1)).otherwise(F.substring_index("host", ".", -n))

    return df.withColumn("suffix", last(1)).withColumn("domain", last(2))


def _strength(groups: DataFrame) -> float:
    """Pages that a prior over these groups (``n, bad``) is worth, by the method of moments."""
    rate = F.col("bad") / F.col("n")
    s = groups.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                   F.sum(F.col("n") * rate * rate).alias("squares"),
                   F.sum(F.col("n") * F.col("n")).alias("sizes")).first()
    if not s["n"] or s["k"] < 2:
        return LEAST_STRENGTH
    mean = s["bad"] / s["n"]
    chance = mean * (1 - mean)
    between = (s["squares"] - s["n"] * mean * mean - (s["k"] - 1) * chance) / (s["n"] - s["sizes"] / s["n"])
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, chance / between - 1)) if between > 0 else MOST_STRENGTH


def reputation(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float]:
    """Posterior share of bad pages per suffix, domain and host, and over all pages.

    ``outcomes`` has a ``host`` and ``bad`` (true, false, or null if unknown) per page.  Each
    table has the level's key, ``bad_share`` and ``least_bad``, the low bound of the share.
    Without outcomes the tables are empty and the share over all pages is 0.
    """
    hosts = (with_levels(outcomes.filter("host IS NOT NULL AND bad IS NOT NULL"))
             .groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("int")).alias("bad")))
    # Each level below reads the counts again, which would judge every page anew.
    hosts = stored(hosts, "host_outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0

    tables: dict[str, DataFrame] = {}
    parent, prior = None, F.lit(overall)
    for level, above in zip(LEVELS, (None, *LEVELS)):
        keys = [level] if above is None else [above, level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        strength = _strength(groups)
        if parent is not None:
            groups, prior = groups.join(parent.select(above, F.col("bad_share").alias("prior")), above), F.col("prior")
        share = (strength * prior + F.col("bad")) / (strength + F.col("n"))
        deviation = F.sqrt(share * (1 - share) / (strength + F.col("n") + 1))
        parent = tables[level] = groups.select(level, share.alias("bad_share"),
                                               (share - BOUND_DEVIATIONS * deviation).alias("least_bad"))
    return tables, overall


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith(f".{rule_host}"))
                           & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = MOST_BAD) -> DataFrame:
    """``page_id, host, path, rule, verdict, least_bad`` for every row of ``pages`` (``page_id, url``).

    A rule decides where one fits; otherwise a page is blocked if the low bound of its host's
    bad share is over ``most_bad`` or over ``STANDS_OUT`` times the share of all pages.  A host
    without known pages is judged by its domain, then its suffix, then allowed.  Null
    and malformed urls have an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    judged = with_levels(pages.select("page_id", host.alias("host"), path.alias("path")))
    tables, overall = reputation(outcomes)
    bound = min(most_bad, STANDS_OUT * overall)
    for level, table in tables.items():
        judged = judged.join(table.select(level, F.col("least_bad").alias(f"{level}_bad")), level, "left")
    least_bad = F.coalesce("host_bad", "domain_bad", "suffix_bad")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    return (judged.select("page_id", "host", "path", rule.alias("rule"), least_bad.alias("least_bad"))
            .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("least_bad") > bound, "block").otherwise("allow")))
            .select("page_id", "host", "path", "rule", "verdict", "least_bad"))
