"""Empirical-Bayes reputation of web hosts, and a filter of urls by it.

Few hosts have many labelled pages. A host's share of bad pages is therefore shrunk towards
that of its registered domain, the domain's towards that of its suffix, and the suffix's
towards that of all pages. How strongly is estimated from the data: a beta-binomial prior
per level, with its spread fitted by moments. A host is blocked when even the lower bound of
its posterior share of bad pages is above the limit, so little evidence never blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labels under which countries register domains, as in ``co.uk``.
SHARED_LABELS = "ac co com edu gob gouv gov go mil ne net nom or org"
SUFFIX = rf"(?:(?:{SHARED_LABELS.replace(' ', '|')})\.[a-z]{{2}}|[^.]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    """The last label of a host, or the last two where a country has domains below both, as in ``co.uk``."""
    return F.regexp_extract(host, rf"(?:^|\.)({SUFFIX})\z", 1)


def registered_domain(host: Column) -> Column:
    """The suffix of a host with the label before it; the host itself if there is none."""
    return F.coalesce(F.nullif(F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{SUFFIX})\z", 1), F.lit("")), host)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and start of a path) that fits the url, else null."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    return F.coalesce(F.lit(None).cast("string"),
                      *(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))))


def _prior_strength(children: DataFrame) -> tuple[float, float]:
    """How many pages the prior of a level counts for, and the share of bad pages overall.

    The strength comes from the intraclass correlation: how much more the children's shares
    differ than chance would have it.
    """
    bad, pages = children.agg(F.sum("bad"), F.sum("pages")).first()
    p = ((bad or 0) + 0.5) / ((pages or 0) + 1)
    share = F.col("bad") / F.col("pages")
    spread, squares, n = children.where("pages > 0").agg(
        F.sum(F.col("pages") * F.pow(share - p, 2)) / (p * (1 - p)), F.sum(F.pow("pages", F.lit(2))), F.count("*")).first()
    room = pages - squares / pages - (n - 1) if n > 1 else 0
    correlation = (spread - (n - 1)) / room if room > 0 else 0.1
    return 1 / min(max(correlation, 0.001), 0.9) - 1, p


def _shrunk(children: DataFrame, parents: DataFrame | None = None, parent: str | None = None) -> DataFrame:
    """Adds ``strength`` and the posterior mean ``share``, shrunk towards the parent's."""
    strength, overall = _prior_strength(children)
    prior = children.withColumn("prior", F.lit(overall)) if parents is None else children.join(
        parents.select(parent, F.col("share").alias("prior")), parent)
    return prior.withColumn("strength", F.lit(strength)).withColumn(
        "share", (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("pages") + F.col("strength")))


def host_reputation(pages: DataFrame, deviations: float = 1.64) -> DataFrame:
    """One row per host: labelled ``pages``, ``bad`` ones, posterior ``share`` and ``lower`` bound.

    ``pages`` has ``host`` and ``is_bad`` (null: not labelled). ``deviations``: how many standard
    deviations of the posterior the bound lies below its mean. Hosts without labelled pages
    get what their domain suggests. An empty table gives an empty result.
    """
    hosts = stored(pages.groupBy("host").agg(F.sum(F.col("is_bad").cast("long")).alias("bad"), F.count("is_bad").alias("pages"))
             .select("host", registered_domain(F.col("host")).alias("domain"), public_suffix(F.col("host")).alias("suffix"),
                     F.coalesce("bad", F.lit(0)).alias("bad"), "pages"), "hosts")
    counts = (F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counts), suffixes, "suffix")
    known = _shrunk(hosts, domains, "domain")
    sd = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + F.col("strength") + 1))
    return known.select("host", "pages", "bad", "share", F.greatest(F.lit(0.0), F.col("share") - deviations * sd).alias("lower"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], limit: float = 0.5,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """A verdict for every row of ``pages``: its rule's, else that of its host's reputation.

    ``labels`` has ``page_id`` and ``is_bad``; ``rules`` maps a host with the start of a path
    to ``allow`` or ``block``. A null url, or one without ``://``, has an empty host and path
    and is judged like any host. Repeated rows stay; repeated labels of a page count as bad
    if one of them is.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    outcome = labels.groupBy("page_id").agg(F.max("is_bad").alias("is_bad"))
    reputation = host_reputation(rows.join(outcome, "page_id", "left").select("host", "is_bad"))
    judged = rows.join(reputation, "host", "left").withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce(by_rule, F.when(F.col("lower") > limit, "block").otherwise("allow")).alias("verdict"),
                         F.col("share").alias("bad_share"), F.col("lower").alias("bad_share_lower"))
