"""URL filters: explicit rules first, then trust and distrust over the links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.staging import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and its ``ruled`` verdict (both null where none fits) to rows with ``host`` and ``path``.

    A rule such as ``("block", "example.com/de/")`` fits its host and all
    subdomains where the path starts with the rule's. The longest one wins.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(r.partition("/")[0], "/" + r.partition("/")[2], r, verdict) for verdict, r in rules],
        "parent string, start string, rule string, ruled string",
    )
    # which rules a host falls under is looked up once per host, not per page
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = (
        pages.select("host")
        .distinct()
        .withColumn("parent", F.explode(parents))
        .join(F.broadcast(table), "parent")
        .groupBy("host")
        .agg(F.reverse(F.array_sort(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "ruled", "start")))).alias("rules"))
    )
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    return (
        pages.join(by_host, "host", "left")
        .withColumn("fit", F.get(fits, F.lit(0)))
        .select(*pages.columns, "fit.rule", "fit.ruled")
    )


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and ``n``, their number."""
    links = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    target = host_and_path(F.regexp_replace("link", "^//", "http://"))[0]
    found = pages.select(F.col("host").alias("src"), F.explode(links).alias("link")).select("src", target.alias("dst"))
    return found.where("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, close: float = 1e-4) -> DataFrame:
    """Personalised PageRank of ``trust`` along the links and of ``distrust`` against them.

    ``seeds`` has ``host`` and its ``trusted`` and ``blocked`` seed weights, each
    adding up to 1 (or to 0 without seeds). Rounds end when both have moved by less
    than ``close`` in all and no further host was reached. Returns every host that
    a seed reaches.
    """
    shares = (
        links.join(links.groupBy("src").agg(F.sum("n").alias("out")), "src")
        .join(links.groupBy("dst").agg(F.sum("n").alias("into")), "dst")
        .select("src", "dst", (F.col("n") / F.col("out")).alias("down"), (F.col("n") / F.col("into")).alias("up"))
    )
    shares = stage(shares, "host-links")
    start = stage(seeds.where("trusted > 0 or blocked > 0"), "host-seeds")
    now = start.select("host", F.col("trusted").alias("trust"), F.col("blocked").alias("distrust"))
    while True:
        passed = shares.join(now, shares["src"] == now["host"]).select(
            F.col("dst").alias("host"), (damping * F.col("trust") * F.col("down")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        returned = shares.join(now, shares["dst"] == now["host"]).select(
            F.col("src").alias("host"), F.lit(0.0).alias("trust"), (damping * F.col("distrust") * F.col("up")).alias("distrust")
        )
        kept = start.select(
            "host", ((1 - damping) * F.col("trusted")).alias("trust"), ((1 - damping) * F.col("blocked")).alias("distrust")
        )
        sums = [F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")]
        new = stage(kept.unionByName(passed).unionByName(returned).groupBy("host").agg(*sums), "host-trust")
        old = now.select("host", (-F.col("trust")).alias("trust"), (-F.col("distrust")).alias("distrust"))
        moved = new.unionByName(old).groupBy("host").agg(*sums, F.count("*").alias("n"))
        change, reached = moved.agg(F.sum(F.abs("trust") + F.abs("distrust")), F.count_if(F.col("n") == 1)).first()
        now = new
        if (change or 0) < close and not reached:
            return now


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], ratio: float = 1.0, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row, and drop its ``html``.

    Where no rule fits, a host is blocked if its distrust exceeds ``ratio`` times
    its trust. Seeds are the hosts most of whose pages a rule allows or blocks,
    each weighing the same. Hosts that no seed reaches are allowed. Columns of
    these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", html)]
    placed = pages.select(F.struct(*own).alias("row"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    ruled = apply_rules(placed.drop("html"), rules)
    most = lambda verdict: F.when(2 * F.count(F.when(F.col("ruled") == verdict, 1)) > F.count("*"), 1.0).otherwise(0.0)
    marked = stage(ruled.where("host != ''").groupBy("host").agg(most("allow").alias("t"), most("block").alias("b")), "host-marks")
    total = marked.agg(F.sum("t").alias("ts"), F.sum("b").alias("bs"))
    each = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    seeds = marked.join(F.broadcast(total)).select("host", each(F.col("t"), F.col("ts")).alias("trusted"), each(F.col("b"), F.col("bs")).alias("blocked"))
    hosts = spread_trust(seeds, host_links(placed)).select("host", (F.col("distrust") > ratio * F.col("trust")).alias("bad"))
    learned = F.when(F.col("bad"), "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "row.*", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict")
    )
