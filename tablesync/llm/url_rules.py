"""Allow and block rules for URLs as a sort-merge range join, in DataFrame operations only.

A URL's host is turned around (``com.example.www``), so that a domain is a prefix
of its subdomains, and is entered once under each of its domains. Domain and path
make the key; a rule then covers the interval of keys that begin with its own.
Intervals of prefixes are nested or apart. Sorted together, each URL sees the
rule that began last, and that rule brings the stack of the rules around it; the
innermost one that still covers the key is the longest match.

The keys of a crowded domain are dealt over several lanes, as many as its share of
the pages asks for, and its rules are repeated in each. So a host with a third of
all pages is swept by many tasks at once, while the rules of all other domains are
sent once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

Rule = tuple[str, str, str]


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; the path runs on to ``?``, ``#`` or the end.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.locate("://", text)
    rest = F.when(at > 0, text.substr(at + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return _lower(host), path


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def domains(host: Column) -> Column:
    """The host turned around and cut after each of its labels, shortest first."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def rule_table(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rules (verdict, host, path) as a DataFrame with the columns ``judge`` reads."""
    return docs.sparkSession.createDataFrame(list(rules), "verdict string, host string, path string")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url",
          page_id: str = "page_id", lanes: int | None = None) -> DataFrame:
    """Give every row of ``pages`` the verdict of the longest rule that fits its URL.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all
    subdomains where the URL's path begins with the rule's; the longest host and path
    together win, then the longer host, then ``allow``. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict`` (``default`` if none fits).
    Null URLs have an empty host and path. A domain is split once it has more than one
    in ``lanes`` of the pages; that defaults to the session's number of shuffle partitions.
    """
    lanes = lanes or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(url)
    read = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"),
                        host.alias("host"), path.alias("path"))
    # The first entry, under the whole host, carries the page's own columns.
    entries = (read.select("*", F.posexplode(F.reverse(domains(F.col("host")))).alias("depth", "domain"))
               .select("row", "domain", F.col("path").alias("key"),
                       F.when(F.col("depth") == 0, F.struct("page_id", "host", "path")).alias("page")))
    crowded = _crowded(entries, pages.count(), lanes)
    entries = (entries.join(crowded, "domain", "left")
               .withColumn("lane", F.pmod("row", F.coalesce("lanes", F.lit(1)))).drop("lanes"))
    sweep = Window.partitionBy("domain", "lane").orderBy("key", F.col("stack").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = (entries.unionByName(_stacks(rules, crowded), allowMissingColumns=True)
             .withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("row is not null"))
    covering = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["path"]))
    best = swept.select("row", "page", F.array_max(covering).alias("rule")).groupBy("row").agg(
        F.max("page").alias("page"), F.max("rule").alias("rule"))
    return best.select("page.*", F.concat("rule.host", "rule.path").alias("rule"),
                       F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))


def _crowded(entries: DataFrame, pages: int, lanes: int) -> DataFrame:
    """The domains with more than one in ``lanes`` of the pages, and how many lanes each needs.

    There are at most ``lanes`` of them per label of a host, however many pages there are, so they can be broadcast.
    """
    needed = F.ceil(F.col("count") * lanes / F.lit(max(pages, 1)))
    return F.broadcast(entries.groupBy("domain").count().select("domain", needed.alias("lanes")).where("lanes > 1").checkpoint())


def _stacks(rules: DataFrame, crowded: DataFrame) -> DataFrame:
    """Each rule with the rules of its domain that enclose it, once per lane of the domain."""
    clean = rules.select(_lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict")
    rule = F.struct((F.length("host") + F.length("path")).alias("reach"), F.length("host").alias("within"),
                    (F.col("verdict") == "allow").alias("allows"), "host", "path", "verdict")
    keyed = clean.select(F.element_at(domains(F.col("host")), -1).alias("domain"), F.col("path").alias("key"), rule.alias("rule"))
    starts = F.transform(F.sequence(F.lit(0), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))
    outer = keyed.select("domain", F.col("key").alias("start"), "rule")
    return (keyed.select("domain", "key").distinct().withColumn("start", F.explode(starts))
            .join(outer, ["domain", "start"]).groupBy("domain", "key").agg(F.collect_list("rule").alias("stack"))
            .join(crowded, "domain", "left")
            .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("lanes", F.lit(1)) - 1))).drop("lanes"))
