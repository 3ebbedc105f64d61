"""Judge pages by fixed rules for addresses and by the reputation of their hosts.

The reputation of a host is the share of its pages with a good outcome. Most hosts have few
labelled pages, so each share is shrunk towards that of the registered domain, which is shrunk
towards that of its suffix, and that towards the share of all pages. Each level has a beta prior
whose strength is estimated from how much the shares differ at that level (empirical Bayes). A
host is blocked if even the upper bound of its posterior share is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.expressions import host_of, path_of
from starmart.sources.tables import read_table

#: (address, verdict). An address is a host, which covers its subdomains, and the start of a path.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za")
#: A host is blocked if its share of good pages is below this with a probability of 95%.
MIN_GOOD = 0.5
UPPER_95 = 1.645
#: Strength of a prior where no two groups can be compared, and its limits elsewhere.
USUAL_STRENGTH, WEAKEST, STRONGEST = 10.0, 0.5, 1000.0


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL. Meant for some hundred rules."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label before it."""
    long = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _strength(groups: DataFrame, parent: str) -> Column:
    """Strength of the beta prior of ``groups`` (parent, n, good), by the method of moments."""
    sums = groups.where("n > 0").groupBy(parent).agg(
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        (F.count(F.lit(1)) - 1).alias("others"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("good2"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("n2"),
    )
    share = F.col("good") / F.col("n")
    noise = share * (1 - share)
    between = F.sum(F.col("good2") - F.col("good") * share - noise * F.col("others"))
    possible = F.sum(noise * (F.col("n") - F.col("n2") / F.col("n") - F.col("others")))
    alike = F.when(possible > 1e-9, between / possible)
    strength = F.when(alike > 0, (1 - alike) / alike).when(alike <= 0, F.lit(STRONGEST))
    bounded = F.least(F.lit(STRONGEST), F.greatest(F.lit(WEAKEST), strength))
    return F.coalesce(sums.agg(F.when(alike.isNotNull(), bounded)).scalar(), F.lit(USUAL_STRENGTH))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """(host, n, good, share, upper) for each host of ``outcomes`` (host, good).

    ``good`` is true or false, or NULL for a page without a label. ``share`` is the mean of the
    posterior and ``upper`` its bound at 95%, from the normal approximation. Without any label
    all shares are 0.5.
    """
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.count_if(F.col("good")).alias("good"))
        .select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), "n", "good")
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = F.coalesce(suffixes.agg((F.sum("good") + 1) / (F.sum("n") + 2)).scalar(), F.lit(0.5))

    def shrunk(strength: Column, towards: Column) -> Column:
        return (F.col("good") + strength * towards) / (F.col("n") + strength)

    of_suffix = suffixes.select("suffix", shrunk(_strength(suffixes.withColumn("all", F.lit(1)), "all"), overall).alias("suffix_share"))
    of_domain = domains.join(of_suffix, "suffix").select(
        "domain", shrunk(_strength(domains, "suffix"), F.col("suffix_share")).alias("domain_share")
    )
    strength = _strength(hosts, "domain")
    posterior = hosts.join(of_domain, "domain").select(
        "host", "n", "good", shrunk(strength, F.col("domain_share")).alias("share"), (F.col("n") + strength).alias("weight")
    )
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return posterior.select("host", "n", "good", "share", (F.col("share") + UPPER_95 * spread).alias("upper"))


def judge(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict, share and upper for every row of ``pages`` (page_id, url).

    ``outcomes`` (url, good) has the labelled pages. The longest fitting rule decides; where none
    fits, the host's reputation does. A url that is NULL or has no ``://`` has an empty host and
    path, and empty hosts have a reputation like any other. Repeated rows are judged alike.
    """
    labelled = outcomes.select(host_of(F.col("url")).alias("host"), F.col("good").cast("boolean").alias("good"))
    addresses = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    unlabelled = addresses.select("host", F.lit(None).cast("boolean").alias("good"))
    known = host_reputations(labelled.unionByName(unlabelled)).select("host", "share", "upper")
    ruled = addresses.withColumn("r", matching_rule(F.col("host"), F.col("path")))
    by_host = F.when(F.col("upper") < MIN_GOOD, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", by_host).alias("verdict"), "share", "upper"
    )


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, good) of the pages whose document has a label; a path has the document's id after the language."""
    doc_id = F.regexp_extract(path_of(F.col("url")), r"^/[a-z]+/([0-9]{1,18})", 1)
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    shown = pages.select("url", F.when(doc_id != "", doc_id.cast("bigint")).alias("doc_id"))
    return shown.join(labels.where("quality is not null").select("doc_id", good.alias("good")), "doc_id").select("url", "good")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored page, with reputations from the labels of the documents they show."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge(pages, page_outcomes(pages, read_table(spark, folder, "labels")))
