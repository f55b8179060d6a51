"""Judging web addresses by the reputation of their hosts, in DataFrame functions only.

The outcomes of labelled pages (good or bad) are counted per host, registered domain and
suffix. Each level has a beta-binomial prior centred on the level above, whose strength is
estimated from how much the shares of good pages differ among its members. A host with many
labelled pages is judged by them, one with few by its domain. An address passes if the upper
end of the credible interval of its share of good pages reaches the wanted share: only what
is bad beyond doubt is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.suffixes import labels_below


class Rule(NamedTuple):
    """Allows or blocks a host, with its subdomains, under a path prefix."""
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for null and for text without ``://``.
    """
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _last_labels(host: Column, labels: int) -> Column:
    """The end of a host, without its port; hosts of fewer labels stand for themselves."""
    return F.substring_index(F.regexp_replace(host, r":\d*$", ""), ".", -labels)


def registered_domain(host: Column) -> Column:
    """The part of a host that was registered: one label and the suffix below it, such as co.uk or com."""
    # As a literal, the table would stand in the plan once for every use.
    rows = pa.table({"below": pa.array([list(labels_below().items())], pa.map_(pa.string(), pa.string()))})
    table = SparkSession.active().createDataFrame(rows).scalar()
    domain = _last_labels(host, 2)
    for labels in (1, 2, 3):
        below, name = table[_last_labels(host, labels)], _last_labels(host, labels + 1)
        label = F.substring_index(name, ".", 1)
        domain = (F.when(below.contains(F.concat(F.lit(".!"), label, F.lit("."))), name)
                  .when(below.contains(F.concat(F.lit("."), label, F.lit("."))) | below.contains(".*."), _last_labels(host, labels + 2))
                  .otherwise(domain))
    return domain


def suffix(host: Column) -> Column:
    """The last label of a host."""
    return _last_labels(host, 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (host and path together) that fits, as a struct of ``rule`` and ``verdict``.

    The rules are a short, hand-kept list; they become one expression. Of rules of equal
    length the first in the list wins. Null if none fits.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _strength(members: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and strength (in pages) of the beta prior that the members of each group share.

    The method of moments: the spread of the members' shares beyond what chance gives to
    pages drawn from one share. Groups that show no such spread get the largest strength.
    """
    sums = members.groupBy(*keys).agg(
        F.sum("good").alias("all_good"), F.sum("pages").alias("all_pages"), F.count("*").alias("members"),
        F.sum(F.col("good") * F.col("good") / F.col("pages")).alias("squares"),
        F.sum(F.col("pages") * F.col("pages")).alias("page_squares"))
    # A uniform page on either side keeps the mean inside (0, 1).
    mean = (F.col("all_good") + 1) / (F.col("all_pages") + 2)
    chance = mean * (1 - mean)
    spread = F.col("squares") - F.col("all_good") * F.col("all_good") / F.col("all_pages")
    reach = F.col("all_pages") - F.col("page_squares") / F.col("all_pages")
    between = F.greatest(F.lit(0.0), (spread - (F.col("members") - 1) * chance) / reach)
    strength = F.when((F.col("members") > 1) & (between > 0), chance / between - 1).otherwise(F.lit(1000.0))
    return sums.select(*keys, "all_good", "all_pages", mean.alias("mean"),
                       F.least(F.greatest(strength, F.lit(2.0)), F.lit(1000.0)).alias("strength"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages of every host in ``outcomes`` (``host``, ``good`` 0 or 1).

    Returns one row per host, one per registered domain (``host`` null) and one per suffix
    (``domain`` null too), each with the ``alpha`` and ``beta`` of its posterior, and a row
    with all three null for all pages together. Rows with a null outcome or an empty host
    take no part. Counts are summed before any shuffle, so a host of any size is one row.
    """
    hosts = (outcomes.filter(F.col("good").isNotNull() & (F.col("host") != ""))
             .groupBy("host").agg(F.sum(F.col("good").cast("double")).alias("good"),
                                  F.count("*").cast("double").alias("pages"))
             .withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host"))}))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))

    top = _strength(suffixes, []).select(F.col("mean").alias("m"), F.col("strength").alias("s"))
    prior = top.select(F.struct("m", "s")).scalar()

    def shrunk(level: DataFrame) -> DataFrame:
        return level.withColumns({"alpha": F.col("m") * F.col("s") + F.col("good"),
                                  "beta": (1 - F.col("m")) * F.col("s") + F.col("pages") - F.col("good")})

    of_suffix = shrunk(suffixes.withColumn("prior", prior).select("*", "prior.m", "prior.s"))
    below_suffix = (_strength(domains, ["suffix"]).select("suffix", F.col("strength").alias("s"))
                    .join(of_suffix.select("suffix", (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("m")), "suffix"))
    of_domain = shrunk(domains.join(below_suffix, "suffix"))
    below_domain = (_strength(hosts, ["domain"]).select("domain", F.col("strength").alias("s"))
                    .join(of_domain.select("domain", (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("m")), "domain"))
    of_host = shrunk(hosts.join(below_domain, "domain"))
    null = F.lit(None).cast("string")
    return (of_host.select("host", "domain", "suffix", "alpha", "beta")
            .unionByName(of_domain.select(null.alias("host"), "domain", "suffix", "alpha", "beta"))
            .unionByName(of_suffix.select(null.alias("host"), null.alias("domain"), "suffix", "alpha", "beta"))
            .unionByName(top.select(null.alias("host"), null.alias("domain"), null.alias("suffix"),
                                    (F.col("m") * F.col("s")).alias("alpha"), ((1 - F.col("m")) * F.col("s")).alias("beta"))))


def upper_bound(alpha: Column, beta: Column, deviations: float) -> Column:
    """Upper end of the credible interval of a share with a Beta(alpha, beta) posterior, by
    the normal approximation."""
    total = alpha + beta
    return alpha / total + deviations * F.sqrt(alpha * beta / (total * total * (total + 1)))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule] | None = None, min_good: float = 0.8,
               deviations: float = 1.645, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allows or blocks every address by rule, or else by the reputation of its host.

    ``outcomes`` has a ``url`` and ``good`` (0, 1 or null) per labelled page. Without a rule,
    an address is blocked if the upper bound of its share of good pages stays below
    ``min_good``. A host without labelled pages takes the posterior of its domain, then of
    its suffix, then of all pages; without any labelled page everything is allowed.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule`` (null: none),
    ``verdict`` and ``good_bound`` (null without labelled pages). A null address, or one
    without ``://``, has an empty host and path and is judged by all pages together.
    Repeated rows stay repeated; other columns are not read.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "good"))
    bound = upper_bound(F.col("alpha"), F.col("beta"), deviations)
    # Hosts are summed to one row each before they meet the posteriors, and each posterior
    # level is joined to hosts, not to pages.
    hosts = rows.select("host").distinct().withColumns(
        {"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host"))})
    own = reputation.filter("host is not null").select("host", bound.alias("b1"))
    domain = reputation.filter("host is null and domain is not null").select("domain", bound.alias("b2"))
    tail = reputation.filter("domain is null and suffix is not null").select("suffix", bound.alias("b3"))
    every = reputation.filter("suffix is null").select(bound).scalar()
    judged = (hosts.join(own, "host", "left").join(domain, "domain", "left").join(tail, "suffix", "left")
              .select("host", F.coalesce("b1", "b2", "b3", every).alias("good_bound")))
    rule = matching_rule(F.col("host"), F.col("path"), rules or [])
    by_host = F.when(F.col("good_bound") < min_good, "block").otherwise("allow")
    return rows.join(judged, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], by_host).alias("verdict"), "good_bound")
