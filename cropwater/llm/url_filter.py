"""Filter pages by their host's reputation, learned from labelled pages, and by explicit rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwater.llm.tables import stored

# (action, host, path): the rule holds for the host and its subdomains, for paths that start like its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Suffixes of two labels under which domains are registered; all others have one label.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr",
    "co.in", "co.za", "com.br", "com.mx", "com.ar", "com.cn", "com.tr", "com.tw", "com.sg", "com.hk",
)
# A host is blocked if its share of bad pages is above MAX_BAD with the confidence that Z stands for (one-sided 95 %).
MAX_BAD = 0.5
Z = 1.645
# Pages' worth of evidence that a level hands down at most to the one below.
PRIOR_PAGES = (2.0, 50.0)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``action``; null if none does.

    Rules are part of the plan: keep them to some thousands.
    """
    fitting = [F.when(((host == site) | host.endswith("." + site)) & path.startswith(start),
                      F.struct(F.lit(site + start).alias("rule"), F.lit(action).alias("action")))
               for action, site, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, action: string>"))


def host_levels(pages: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of each ``host``."""
    suffix = F.when(F.substring_index("host", ".", -2).isin(*TWO_LABEL_SUFFIXES), F.substring_index("host", ".", -2)) \
        .otherwise(F.substring_index("host", ".", -1))
    labels = F.size(F.split("suffix", r"\.")) + 1
    domain = F.array_join(F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), labels), ".")
    return pages.withColumn("suffix", suffix).withColumn("domain", domain)


def shrunk(children: DataFrame, parent: str | None) -> DataFrame:
    """Give each group its posterior mean ``rate`` under a beta prior from the groups beside it.

    ``children`` has ``pages`` and ``bad`` of each group, and with ``parent``
    that group's posterior ``prior_rate``.  The prior's weight in pages is
    fitted by moments: the more the groups under one parent differ beyond what
    chance explains, the less the parent counts.
    """
    by = [parent] if parent else []
    mean = F.col("prior_rate")
    spread = children.groupBy(*by).agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - mean, F.lit(2))).alias("between"),
        F.sum("pages").alias("all"), F.sum(F.col("pages") * F.col("pages")).alias("squares"),
        F.count("*").alias("groups"), F.first("prior_rate").alias("mean"))
    variance = F.col("mean") * (1 - F.col("mean"))
    surplus = F.try_divide(F.col("between") - (F.col("groups") - 1) * variance, F.col("all") - F.try_divide("squares", "all"))
    weight = F.when(surplus > 0, F.try_divide(variance, surplus) - 1)
    low, high = PRIOR_PAGES
    spread = spread.select(*by, F.least(F.greatest(F.coalesce(weight, F.lit(high)), F.lit(low)), F.lit(high)).alias("weight"))
    joined = children.join(spread, parent) if parent else children.withColumn("weight", F.lit(spread.first().weight))
    return joined.withColumn("rate", (F.col("bad") + F.col("weight") * mean) / (F.col("pages") + F.col("weight")))


def reputations(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Posterior bad rates of suffixes, domains and hosts.

    ``labelled`` has ``host``, ``domain``, ``suffix`` and ``bad`` (0 or 1) for
    every labelled page.  Each level is shrunk towards the one above, the
    suffixes towards the rate over all pages.
    """
    hosts = stored(labelled.groupBy("suffix", "domain", "host").agg(
        F.count("*").alias("pages"), F.sum("bad").alias("bad")), "host-outcomes")
    total = hosts.agg(((F.sum("bad") + 1) / (F.sum("pages") + 2)).alias("rate")).first().rate
    counts = lambda *by: hosts.groupBy(*by).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = shrunk(counts("suffix").withColumn("prior_rate", F.lit(0.5 if total is None else total)), None)
    suffixes = stored(suffixes.select("suffix", "rate", "weight"), "suffix-rates")
    above = suffixes.select("suffix", F.col("rate").alias("prior_rate"))
    domains = stored(shrunk(counts("suffix", "domain").join(above, "suffix"), "suffix")
                     .select("domain", "rate", F.col("weight") + F.col("pages")), "domain-rates").toDF("domain", "rate", "weight")
    above = domains.select("domain", F.col("rate").alias("prior_rate"))
    judged = shrunk(hosts.join(above, "domain"), "domain")
    return suffixes, domains, judged.select("host", "rate", (F.col("weight") + F.col("pages")).alias("weight"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               max_bad: float = MAX_BAD) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` has ``page_id`` and ``url``; ``labels`` says of some pages, by
    ``page_id``, whether they are ``bad`` (0 or 1).  The longest rule that fits
    decides; without one, a page is blocked if the lower bound of its host's
    posterior rate of bad pages is above ``max_bad``.  A host without labelled
    pages has its domain's posterior, else its suffix's, else it is allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``bad_rate`` (null where nothing is known), a row for every row of
    ``pages``.  A null url or one without ``://`` has an empty host and path.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    outcomes = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    suffixes, domains, hosts = reputations(host_levels(split.where("host <> ''").join(outcomes, "page_id")))
    known = host_levels(split)
    for name, rates in (("host", hosts), ("domain", domains), ("suffix", suffixes)):
        known = known.join(rates.select(name, F.struct("rate", "weight").alias(f"{name}_posterior")), name, "left")
    posterior = F.coalesce("host_posterior", "domain_posterior", "suffix_posterior")
    rate = posterior["rate"]
    lower = rate - Z * F.sqrt(rate * (1 - rate) / (posterior["weight"] + 1))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(lower > max_bad, "block").otherwise("allow")
    return known.select("page_id", "host", "path", rule["rule"].alias("rule"),
                        F.coalesce(rule["action"], learned).alias("verdict"), rate.alias("bad_rate"))
