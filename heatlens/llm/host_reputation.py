"""Filter pages by URL rules and by the reputation of their host.

Pages that a rule decides are labelled outcomes: blocked ones count as bad.
A host with few outcomes says little by itself, so its rate of bad pages is
shrunk towards its registered domain, the domain's towards its public
suffix, and the suffix's towards the rate of all pages.  The strength of each
step is estimated from the data (empirical Bayes with beta-binomial priors).
A host is blocked only when even the lower bound of its posterior rate is
above the tolerated rate.  A host without outcomes is judged by its domain and
suffix, with their uncertainty; if the suffix has none either, nothing is
known and the host is allowed.

Everything is built from DataFrame functions.  Outcomes are counted per host
before they are joined, so a host with a third of all pages costs one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.llm.storage import table, unused_name
from heatlens.sources.stored import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Second-level labels that, before a country code, belong to the suffix (``co.uk``).
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    """Last label of a host, or the last two for names such as ``co.uk``."""
    two = F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(SHARED_SECOND_LEVELS)})\.[^.]{{2}})$", 1)
    return F.when(two != "", two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix with the label before it."""
    labels = F.size(F.split(public_suffix(host), r"\."))
    return F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _shrunk(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Add ``strength`` and ``prior`` to groups with ``n`` and ``bad``.

    The prior mean is the rate of the parent.  The strength, in pages, is the
    beta-binomial estimate by moments: the more the groups' rates differ
    beyond chance, the less weight the prior gets.  Groups without pages have
    no say in it.  ``parents`` has the parent's name, ``rate`` and ``variance``.
    """
    joined = groups.join(parents, parent, "left")
    spread = F.pow(F.try_divide("bad", "n") - F.col("rate"), 2)
    chance = F.col("rate") * (1 - F.col("rate"))
    moments = joined.where("n > 0").agg(
        F.avg(spread).alias("spread"), F.avg(chance).alias("full"), F.avg(F.try_divide(chance, F.col("n"))).alias("noise"))
    strength = F.when(F.col("spread") > F.col("noise"),
                      (F.col("full") - F.col("spread")) / (F.col("spread") - F.col("noise"))).otherwise(1000.0)
    one = moments.select(F.coalesce(F.greatest(F.lit(1.0), F.least(F.lit(1000.0), strength)), F.lit(1.0)).alias("strength"))
    return joined.join(F.broadcast(one)).withColumnsRenamed({"rate": "prior", "variance": "prior_variance"})


def _posterior(shrunk: DataFrame) -> DataFrame:
    """Add ``rate`` and its ``variance``, which includes that of the prior mean."""
    weight = F.col("n") + F.col("strength")
    rated = shrunk.withColumn("rate", (F.col("bad") + F.col("strength") * F.col("prior")) / weight)
    own = F.col("rate") * (1 - F.col("rate")) / (weight + 1)
    return rated.withColumn("variance", own + F.pow(F.col("strength") / weight, 2) * F.col("prior_variance"))


def host_reputation(outcomes: DataFrame, tolerated: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Posterior of each host's rate of bad pages.

    ``outcomes`` has ``host``, ``n`` labelled pages and ``bad`` ones among
    them, one row per host; ``n`` may be 0.  The result adds ``rate``,
    ``lower`` (the mean less ``deviations`` posterior standard deviations) and
    ``blocked``.  Rates are null below a suffix without labelled pages.
    """
    named = outcomes.select("host", "n", "bad", registered_domain(F.col("host")).alias("domain"),
                            public_suffix(F.col("host")).alias("suffix"))
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    root = named.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0)).alias("rate"))
    root = root.withColumns({"variance": F.lit(0.0), "all": F.lit("all")})
    suffixes = named.groupBy("suffix").agg(*total).where("n > 0").withColumn("all", F.lit("all"))
    suffixes = _posterior(_shrunk(suffixes, root, "all")).select("suffix", "rate", "variance")
    domains = named.groupBy("domain", "suffix").agg(*total)
    domains = _posterior(_shrunk(domains, suffixes, "suffix")).select("domain", "rate", "variance")
    hosts = _posterior(_shrunk(named.drop("suffix"), domains, "domain"))
    return (hosts.select("host", "n", "bad", "rate", (F.col("rate") - deviations * F.sqrt("variance")).alias("lower"))
            .withColumn("blocked", F.coalesce(F.col("lower") > tolerated, F.lit(False))))


def filter_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    The longest fitting rule decides; other pages get their host's verdict.
    A null URL, or one without ``://``, has an empty host and path and is
    judged like a host nothing is known about.  Columns of ``pages`` that
    bear one of the four names are replaced.
    """
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "verdict": verdict})
    outcomes = judged.groupBy("host").agg(F.count("verdict").alias("n"), F.count_if(F.col("verdict") == "block").alias("bad"))
    blocked = written(host_reputation(written(outcomes, "host-outcomes")).where("blocked").select("host"), "blocked-hosts")
    name = unused_name(judged, "blocked_host")
    blocked = blocked.select(F.col("host").alias(name))
    return (judged.join(blocked, F.col("host") == F.col(name), "left")
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col(name).isNotNull(), "block").otherwise("allow")))
            .drop(name))


def url_verdicts(spark, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
