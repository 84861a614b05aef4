"""URL verdicts from allow and block rules, and from the link graph where no rule fits.

Rules name a host and a path prefix. Pages that a rule allows make their hosts trusted
seeds, pages that a rule blocks make theirs distrusted seeds. Trust follows the links
from host to host (personalised PageRank); distrust runs against them, as whoever links
to a blocked host loses standing. A page without a rule gets the verdict of its host:
blocked when the host has gathered more distrust than trust.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.llm.words import read_table, save_step

#: (verdict, host and path prefix)
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
DAMPING = 0.85
TOLERANCE = 1e-3

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, A-Z in lower case, and its path; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, _ADDRESS, 1)), F.regexp_extract(url, _ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the page's or above it and whose path starts the page's, as (verdict, rule)."""
    choice = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(slash + prefix))
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): how many links lead from one host's pages to another host."""
    target = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)))
    links = pages.select("host", target.alias("target")).select(F.col("host").alias("source"), _lower(F.col("target")).alias("target"))
    return links.filter("source != target and source != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_standing(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) after following the links from the seeds until little changes.

    ``seeds`` holds host, trust and distrust; each of the two sums to 1 over all seeds,
    or is 0 everywhere. Trust moves from source to target, distrust from target to
    source, each in proportion to the number of links.
    """
    share = lambda key: links.groupBy(key).agg(F.sum("n").alias("total")).join(links, key)
    forward = share("source").select(F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("total")).alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    backward = share("target").select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("trust_share"), (F.col("n") / F.col("total")).alias("distrust_share"))
    moves = save_step(forward.union(backward))
    if moves.isEmpty():
        return seeds
    start = seeds.select("host", ((1 - DAMPING) * F.col("trust")).alias("trust"), ((1 - DAMPING) * F.col("distrust")).alias("distrust"))
    # Each round passes on only what arrived in the round before; the sum over all rounds is the rank.
    # Damping shrinks that by a fixed part each time, so the rounds come to an end.
    total = arriving = save_step(start)
    while True:
        arriving = save_step(moves.join(arriving, "host").groupBy(F.col("to").alias("host")).agg(
            (DAMPING * F.sum(F.col("trust") * F.col("trust_share"))).alias("trust"), (DAMPING * F.sum(F.col("distrust") * F.col("distrust_share"))).alias("distrust")))
        total = save_step(total.union(arriving).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
        moved = arriving.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0]
        if (moved or 0.0) < TOLERANCE:
            return total


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits (or null) and the verdict.

    A null URL or one without ``://`` has an empty host, which no rule fits and no link
    reaches; it is allowed, as is every host with no standing at all.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    counts = save_step(ruled.groupBy("host").agg(F.count_if(F.col("fit.verdict") == "allow").alias("allowed"), F.count_if(F.col("fit.verdict") == "block").alias("blocked")))
    whole = counts.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    seeds = counts.select("host", (F.col("allowed") / F.lit(float(whole["allowed"] or 1))).alias("trust"), (F.col("blocked") / F.lit(float(whole["blocked"] or 1))).alias("distrust"))
    standing = spread_standing(seeds, host_links(placed)).select("host", (F.col("distrust") > F.col("trust")).alias("distrusted"))
    by_host = F.when(F.coalesce("distrusted", F.lit(False)), "block").otherwise("allow")
    return ruled.drop("html").join(standing, "host", "left").select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
