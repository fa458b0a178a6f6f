"""URL filtering by curated rules and learned host reputation.

Most hosts have few labelled pages, too few to judge them alone.  Their share of
bad pages is therefore shrunk towards that of their registered domain, the
domain's towards that of its suffix, and the suffix's towards the whole.  How
strongly is learned too: the more the hosts of a domain differ from each other,
the less a host borrows (a beta-binomial prior fitted by moments, level by level).
A host is blocked only if even the lower bound of its bad share lies far above the
share of bad pages everywhere.  Where hosts don't differ in this, none is blocked.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import checkpointed, free_name, lower_ascii

# Some suffixes of two labels under which domains are registered; callers can give a full list.
SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "co.nz", "com.br", "co.in", "co.za"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without it."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct ``name, verdict``; null if none fits."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def _levels(host: Column, suffixes: Collection[str]) -> tuple[Column, Column]:
    """A host's registered domain and suffix: the longest listed suffix, else its last label."""
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    domain, suffix = last(2), last(1)
    for size in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        listed = last(size).isin([s for s in suffixes if s.count(".") + 1 == size])
        domain, suffix = F.when(listed, last(size + 1)).otherwise(domain), F.when(listed, last(size)).otherwise(suffix)
    return domain, suffix


def _strength(groups: DataFrame) -> Column:
    """Pseudo-counts of the prior that explains how ``bad / n`` varies around ``prior``.

    By moments: the rates' variance beyond what counting explains gives the share
    of variance between groups, ``rho``, and the strength is ``1 / rho - 1``.
    """
    expected = F.sum(F.col("prior") * (1 - F.col("prior")))
    seen = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n"))
    rho = (seen - expected) / F.nullif(F.sum((F.col("n") - 1) * F.col("prior") * (1 - F.col("prior"))), F.lit(0.0))
    return groups.agg(F.least(F.greatest(F.coalesce(rho, F.lit(0.01)), F.lit(0.001)), F.lit(0.5)).alias("rho")).select(
        (1 / F.col("rho") - 1).alias("strength")
    )


def reputations(outcomes: DataFrame, deviations: float = 2.0, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """Bad share of every host with labelled pages: ``host, domain, suffix, level, bad_share, lower_bound``.

    ``outcomes`` has a row ``host, bad`` per labelled page (``bad`` a boolean; null
    is no label).  The bound lies ``deviations`` standard deviations of the
    posterior below its mean.  Rows with level ``domain`` or ``suffix`` judge hosts
    that have no labelled page themselves; the row with level ``all`` every other host.
    """
    labelled = outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(
        F.sum(F.col("bad").cast("double")).alias("bad"), F.count("*").cast("double").alias("n")
    )
    domain, suffix = _levels(F.col("host"), suffixes)
    hosts = checkpointed(labelled.withColumn("domain", domain).withColumn("suffix", suffix))
    sums = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    everything = hosts.agg(*sums).select(F.lit("all").alias("level"), F.lit("").alias("name"), "bad", "n", F.lit(0.5).alias("prior"), F.lit(2.0).alias("strength"))
    found = [everything.where("n > 0").withColumn("mean", (F.col("bad") + 1) / (F.col("n") + 2))]
    parent = found[0].select(F.lit("").alias("above"), F.col("mean").alias("prior"))
    for level, name, above in (("suffix", "suffix", F.lit("")), ("domain", "domain", F.col("suffix")), ("host", "host", F.col("domain"))):
        groups = hosts.groupBy(F.col(name).alias("name"), above.alias("above")).agg(*sums).join(parent, "above")
        shrunk = checkpointed(
            groups.crossJoin(F.broadcast(_strength(groups))).withColumn(
                "mean", (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))
            )
        )
        found.append(shrunk.select(F.lit(level).alias("level"), "name", "bad", "n", "prior", "strength", "mean"))
        parent = shrunk.select(F.col("name").alias("above"), F.col("mean").alias("prior"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("level", "name", F.col("n").cast("long").alias("labelled"), F.col("mean").alias("bad_share"), F.greatest(F.col("mean") - deviations * spread, F.lit(0.0)).alias("lower_bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], url: str = "url", odds_ratio: float = 3.0, deviations: float = 2.0, suffixes: Collection[str] = SUFFIXES) -> tuple[DataFrame, str]:
    """``pages`` with a new struct column and its name.

    The struct holds ``host, path, rule, verdict, bad_share, lower_bound``.  The
    longest fitting rule decides; without one, a page is blocked if its host's odds of
    a bad page, by the lower bound, exceed those of all pages ``odds_ratio`` times: a
    host needs 50% where a quarter of all pages is bad, and 14% where one in twenty is.  Hosts without labelled pages are
    judged by their domain, else their suffix, else all pages; without any labels
    everything is allowed.  Null urls and urls without ``://`` have an empty host.
    """
    known = checkpointed(reputations(outcomes, deviations, suffixes))
    host, domain, suffix = (free_name(pages, n) for n in ("host_key", "domain_key", "suffix_key"))
    found, judged = pages.withColumn(host, host_of(F.col(url))), free_name(pages, "judgement")
    own_domain, own_suffix = _levels(F.col(host), suffixes)
    found = found.withColumn(domain, own_domain).withColumn(suffix, own_suffix)
    shares = []
    for level, key in (("host", host), ("domain", domain), ("suffix", suffix)):
        share = free_name(found, f"{level}_share")
        table = known.where(F.col("level") == level).select(F.col("name").alias(key), F.struct("bad_share", "lower_bound").alias(share))
        found = found.join(table, key, "left")
        shares.append(share)
    everywhere = known.where("level = 'all'").select("bad_share", "lower_bound").first()
    rest = F.struct(*[F.lit(everywhere[n] if everywhere else 0.0).alias(n) for n in ("bad_share", "lower_bound")])
    share = F.coalesce(*shares, rest)
    rule = matching_rule(F.col(host), path_of(F.col(url)), rules)
    usual = everywhere["bad_share"] if everywhere else 0.5
    most_bad = odds_ratio * usual / (odds_ratio * usual + 1 - usual)
    verdict = F.coalesce(rule["verdict"], F.when(share["lower_bound"] > most_bad, "block").otherwise("allow"))
    column = F.struct(
        F.col(host).alias("host"), path_of(F.col(url)).alias("path"), rule["name"].alias("rule"), verdict.alias("verdict"),
        share["bad_share"].alias("bad_share"), share["lower_bound"].alias("lower_bound"),
    )
    return found.withColumn(judged, column).select(*pages.columns, judged), judged
