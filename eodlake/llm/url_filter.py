"""Page filters by url rules and host reputation, in built-in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.session import checkpoint_root
from eodlake.sources.tables import read_table

# Verdict by host and path start. The longest rule that fits a url decides.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

# A host is blocked if its share of bad pages is above this, at the lower end of what its outcomes leave likely.
MOST_BAD = 0.5
DEVIATIONS = 1.64

SPACES = " \t\n\x0b\x0c\r"

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit("/" + rule_path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """How many outcomes the prior of a level counts for: the less its groups differ, the more.

    From the variances between and within groups; 1 to 10,000, and 100 where they can't tell.
    """
    share = F.col("bad") / F.col("n")
    x = groups.agg(
        F.count("n").alias("groups"), F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * share * share).alias("spread"),
    ).first()
    if x.groups < 2 or x.n <= x.groups:
        return 100.0
    between = (x.spread - x.bad**2 / x.n) / (x.groups - 1)
    within = (x.bad - x.spread) / (x.n - x.groups)
    size = (x.n - x.squares / x.n) / (x.groups - 1)
    total = between + (size - 1) * within
    return min(1e4, max(1.0, total / (between - within) - 1)) if between > within else 1e4


def _deviation(mean: Column, n: Column) -> Column:
    return F.sqrt(mean * (1 - mean) / (n + 1))


def _member_deviation(mean: Column, deviation: Column, k: float) -> Column:
    """How far an unseen member of a group may lie from the group's mean, which itself is only known up to ``deviation``."""
    return F.sqrt(deviation * deviation + (mean * (1 - mean) - deviation * deviation) / (k + 1))


def with_domain(hosts: DataFrame, public_suffixes: DataFrame | None = None) -> DataFrame:
    """Add the public ``suffix`` of each ``host`` (no host repeated) and its registered ``domain``, one label more.

    The suffix is the longest one in the column ``suffix`` of ``public_suffixes`` (such as ``co.uk``) that ends the
    host, and else its last label.
    """
    labels = F.lit(1).alias("labels")
    if public_suffixes is not None:
        count = F.size(F.split("host", "[.]"))
        ends = hosts.select("host", F.explode(F.sequence(F.lit(1), count)).alias("labels")).withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        longest = ends.join(public_suffixes.select("suffix").distinct(), "suffix").groupBy("host").agg(F.max("labels").alias("labels"))
        hosts, labels = hosts.join(longest, "host", "left"), F.coalesce("labels", F.lit(1)).alias("labels")
    columns = [name for name in hosts.columns if name != "labels"]
    return hosts.select(*columns, labels).select(*columns, F.expr("substring_index(host, '.', -labels)").alias("suffix"), F.expr("substring_index(host, '.', -labels - 1)").alias("domain"))


def host_reputation(outcomes: DataFrame, asked: DataFrame | None = None, public_suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior mean and deviation of each host's share of bad pages.

    ``outcomes`` has a ``host`` and whether the page was ``bad``; rows with a null are left out.
    The beta prior of a host has the mean of its registered domain, that of a domain the mean of
    its public suffix (see ``with_domain``), and that of a suffix the mean of all pages. How strongly each
    prior counts is estimated from the outcomes.

    Each ``host`` in ``asked`` that has no outcomes gets the mean of its domain, or else of its suffix, or
    else of all pages. Its deviation is that of a single host there: the more hosts of a domain differ, the
    less the domain says about another one.
    """
    checkpoint_root(outcomes.sparkSession)
    hosts = outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = with_domain(hosts, public_suffixes).checkpoint()
    total, pages = hosts.agg(F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()

    def summed(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes, domains = summed("suffix"), summed("suffix", "domain")
    of_suffixes, of_domains, of_hosts = _strength(suffixes), _strength(domains), _strength(hosts)
    mean = (F.col("bad") + of_suffixes * total) / (F.col("n") + of_suffixes)
    suffixes = suffixes.select("suffix", mean.alias("suffix_mean"), _deviation(mean, F.col("n") + of_suffixes).alias("suffix_deviation"))
    mean = (F.col("bad") + of_domains * F.col("suffix_mean")) / (F.col("n") + of_domains)
    domains = domains.join(suffixes, "suffix").select("domain", mean.alias("domain_mean"), _deviation(mean, F.col("n") + of_domains).alias("domain_deviation"))
    mean = (F.col("bad") + of_hosts * F.col("domain_mean")) / (F.col("n") + of_hosts)
    known = hosts.join(domains, "domain").select("host", mean.alias("mean"), _deviation(mean, F.col("n") + of_hosts).alias("deviation"))
    if asked is None:
        return known
    others = with_domain(asked.select("host").distinct().join(hosts, "host", "left_anti"), public_suffixes)
    others = others.join(domains, "domain", "left").join(suffixes, "suffix", "left")
    # From all pages down to one suffix, from a suffix to one domain, from a domain to one host.
    mean = F.coalesce("suffix_mean", F.lit(total))
    deviation = F.coalesce("suffix_deviation", _member_deviation(F.lit(total), _deviation(F.lit(total), F.lit(pages)), of_suffixes))
    deviation = F.coalesce("domain_deviation", _member_deviation(mean, deviation, of_domains))
    mean = F.coalesce("domain_mean", mean)
    return known.union(others.select("host", mean, _member_deviation(mean, deviation, of_hosts)))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES, id_column: str = "page_id", url_column: str = "url",
    public_suffixes: DataFrame | None = None,
) -> DataFrame:
    """``allow`` or ``block`` for each url: by the longest rule that fits, else by its host's reputation.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, the path from there to
    ``?`` or ``#``; a null url or one without ``://`` has neither. Hosts without outcomes
    are judged by those of their domain, suffix or all pages; without any outcomes they are allowed.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    parsed = pages.select(F.col(id_column).alias("page_id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    bad = F.col("mean") - DEVIATIONS * F.col("deviation") > MOST_BAD
    return parsed.join(host_reputation(outcomes, parsed, public_suffixes), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(decided, F.when(bad, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict")
    )


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of the pages whose article is the text of a labelled document.

    Article and text are compared without white space and markup; empty ones match nothing. A page is bad if a
    document with its text is labelled as of low quality or toxic.
    """
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)</h1>(.*?)</article>", 1), "<[^>]*>", "")
    for name, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        article = F.replace(article, F.lit(name), F.lit(character))

    def key(text: Column) -> Column:
        return F.xxhash64(F.translate(text, SPACES, "")).alias("key")

    judged = labels.select("doc_id", (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))
    texts = documents.where(F.btrim("text", F.lit(SPACES)) != "").select("doc_id", key(F.col("text"))).join(judged, "doc_id").groupBy("key").agg(F.max("bad").alias("bad"))
    return pages.select(host_of(F.col("url")).alias("host"), key(article)).join(texts, "key").select("host", "bad")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all pages by the url rules and the outcomes of pages with labelled texts."""
    pages, documents, labels = (read_table(spark, tables_dir, name) for name in ("pages", "documents", "labels"))
    return judge_urls(pages, page_outcomes(pages, documents, labels))
