"""Allow and block rules for hosts and paths, matched in one sorted sweep.

A host read from its last label (``org.example.www.``) turns "this host and its
subdomains" into an interval of keys, and such intervals nest. Rule boundaries and urls
are sorted together; each boundary carries the stack of rules that are active from
there on, and each url takes the stack of the last boundary before it. What remains is
to choose the longest active rule whose path fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tables import read_table

RULE_SCHEMA = "host string, path string, verdict string"
EXAMPLE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The key's labels end with a full stop; the next character ends an interval.
_END, _PAST_END = ".", "/"


def url_part(url: Column, part: int) -> Column:
    """1: the host after the first ``://``, 2: the path after it; both empty without."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def _lower(host: Column) -> Column:
    """A to Z in lower case, other letters unchanged."""
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, _END), F.lit(_END))


def boundaries(rules: DataFrame) -> DataFrame:
    """Keys at which the set of active rules changes, with the stack from there on.

    At a host's start its own rules and those of its parent domains are active, at its
    end only the latter. A rule with a null host or path fits nothing; of two rules for
    one host and path, block wins."""
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
    rules = rules.groupBy(_lower(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    labelled = rules.select(
        F.reverse(F.split("host", r"\.")).alias("labels"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"), "path", F.concat("host", "path").alias("rule"), "verdict"
        ).alias("entry"),
    )
    own = labelled.groupBy("labels").agg(F.collect_list("entry").alias("entries"))
    depths = own.select("labels", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth"))
    above = depths.select("labels", "depth", F.slice("labels", F.lit(1), F.col("depth")).alias("domain"))
    entries = above.join(own.select(F.col("labels").alias("domain"), "entries"), "domain")
    inside = F.col("depth") < F.size("labels")
    stacks = own.select("labels").join(
        entries.groupBy("labels").agg(
            F.flatten(F.collect_list("entries")).alias("start"),
            F.flatten(F.collect_list(F.when(inside, F.col("entries")))).alias("end"),
        ),
        "labels",
    )
    ends = F.concat(F.array_join("labels", _END), F.lit(_PAST_END))
    return stacks.select(
        F.explode(F.array(F.struct(_key(F.col("labels")).alias("key"), F.col("start").alias("stack")), F.struct(ends.alias("key"), F.col("end").alias("stack")))).alias("b")
    ).select("b.*")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, the rule that decides (null if none fits) and the verdict.

    The longest rule wins, the later in alphabetical order among equally long ones.
    Urls are dealt evenly to as many sweeps as there are shuffle partitions, and each
    sweep has all boundaries, so one host may have any number of pages."""
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", _lower(url_part(F.col("url"), 1)).alias("host"), url_part(F.col("url"), 2).alias("path"))
    urls = urls.select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(sweeps)).alias("sweep"),
        _key(F.reverse(F.split("host", r"\."))).alias("key"),
        F.struct("page_id", "host", "path").alias("page"),
    )
    marks = boundaries(rules).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"), "key", "stack")
    events = urls.unionByName(marks, allowMissingColumns=True)
    # at equal keys a boundary comes before the urls that it covers
    order = Window.partitionBy("sweep").orderBy("key", F.col("page").isNotNull())
    active = F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = events.withColumn("active", active).where(F.col("page").isNotNull())
    fits = F.filter("active", lambda r: F.startswith(F.col("page.path"), r["path"]))
    best = swept.select("page.*", F.array_max(fits).alias("best"))
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every page under the example rules."""
    return judge(read_table(spark, folder, "pages"), spark.createDataFrame(EXAMPLE_RULES, RULE_SCHEMA))
