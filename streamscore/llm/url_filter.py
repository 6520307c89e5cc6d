"""URL filtering that also reaches the aliases of a blocked address.

Rules allow or block a host with all its subdomains, from a path on. Pages that no rule covers inherit the decision of
the addresses they are equivalent to: redirects and canonical links connect addresses, and in each connected
component an explicit allow outranks any block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.llm.common import ascii_lower, staged
from streamscore.llm.components import connected_components
from streamscore.operators.joins import bounded_broadcast

# Elements that can name another address of the same page.
_TAGS = r"(?i)<(?:link|meta)\s[^>]*>"
_COMMENT = r"(?s)<!--.*?-->"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both are empty for null and where ``://`` is missing."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _address(url: Column) -> Column:
    """What tells addresses apart: everything but the scheme and the fragment, as a digest. Null without ``://``."""

    def digest(u: Column) -> Column:
        host, path = url_parts(u)
        query = F.regexp_extract(u, r"^[^?#]*(\?[^#]*)", 1)
        whole = F.concat(host, F.when(path == "", "/").otherwise(path), query)
        return F.when(F.locate("://", u) > 0, F.unhex(F.md5(whole)))

    return _once(url, digest)


def _attribute(tag: Column, name: str) -> Column:
    """The value of an HTML attribute, empty if the tag lacks it."""
    found = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.replace(F.trim(F.btrim(found, F.lit("\"'"))), F.lit("&amp;"), F.lit("&"))


def _absolute(target: Column, url: Column) -> Column:
    """A link's target as a whole address, read relative to the page that holds it."""
    site, page = F.regexp_extract(url, r"^.*?://[^/?#]*", 0), F.regexp_extract(url, r"^[^?#]*", 0)
    folder = F.concat(site, F.regexp_extract(url, r"^.*?://[^/?#]*(/(?:[^?#]*/)?)", 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike(r"^[?#]"), F.concat(page, target))
            .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), target)))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects in the pages' HTML: ``from_url, to_url``."""
    tags = F.regexp_extract_all(F.regexp_replace("html", _COMMENT, ""), F.lit(_TAGS), F.lit(0))
    tag = F.col("tag")
    canonical = F.when(F.lower(_attribute(tag, "rel")).rlike(r"(^|\s)canonical(\s|$)"), _attribute(tag, "href"))
    refresh = F.when(F.lower(_attribute(tag, "http-equiv")) == "refresh",
                     F.btrim(F.regexp_extract(_attribute(tag, "content"), r"(?i)url\s*=\s*(.*)$", 1), F.lit("\"' ")))
    target = _once(F.coalesce(canonical, refresh), lambda t: F.when(t != "", _absolute(t, F.col("from_url"))))
    return (pages.where(F.col("html").rlike(r"(?i)canonical|refresh") & (F.locate("://", "url") > 0))
            .select(F.col("url").alias("from_url"), F.explode(tags).alias("tag")).select("from_url", target.alias("to_url")))


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the longest rule that fits ``url``: ``rule`` and ``action``, null if none does.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). Of rules equally long, allow comes first.
    """
    homes = bounded_broadcast(staged(rules.groupBy(F.col("host").alias("_home")).agg(
        F.collect_list(F.struct("host", "path", "action")).alias("_own")), "url-rules"))
    labels = homes.agg(F.max(F.size(F.split("_home", r"\.")))).first()[0] or 0
    host, path = url_parts(F.col("url"))
    found = urls.withColumn("host", host).withColumn("path", path).withColumn("_rules", F.expr(
        "cast(array() as array<struct<host: string, path: string, action: string>>)"))
    for n in range(1, labels + 1):  # A rule's host is the last n labels of every host that it covers.
        found = (found.join(homes, F.substring_index("host", ".", -n) == F.col("_home"), "left")
                 .withColumn("_rules", F.concat("_rules", F.coalesce("_own", F.array()))).drop("_home", "_own"))
    fitting = F.filter("_rules", lambda r: F.col("path").startswith(r["path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(F.concat(r["host"], r["path"])).alias("size"), (r["action"] == "allow").alias("allowed"),
        F.concat(r["host"], r["path"]).alias("rule"), r["action"].alias("action"))))
    return (found.withColumn("_rule", longest).withColumn("rule", F.col("_rule.rule"))
            .withColumn("action", F.col("_rule.action")).drop("_rules", "_rule"))


def alias_decisions(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Decision for every linked address whose component holds one: ``address, inherited``."""
    # Filtered after it is written, so that addresses aren't worked out anew for the filter.
    ends = staged(links.select(_address(F.col("from_url")).alias("a"), _address(F.col("to_url")).alias("b"), "from_url", "to_url"),
                  "url-links").where("a is not null and b is not null and a != b")
    parts = connected_components(ends.select("a", "b"))
    urls = (ends.select(F.col("a").alias("node"), F.col("from_url").alias("url"))
            .union(ends.select("b", "to_url")).groupBy("node").agg(F.min("url").alias("url")))
    homes = parts.unionByName(
        parts.select(F.col("component").alias("node"), "component")).distinct()
    judged = staged(with_rule(urls, rules).select("node", "action").join(homes, "node"), "url-components")
    # "allow" sorts before "block".
    decided = judged.groupBy("component").agg(F.min("action").alias("inherited")).where("inherited is not null")
    return judged.join(decided, "component").select(F.col("node").alias("address"), "inherited")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its address and by the addresses it is equivalent to.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` adds pairs ``from_url, to_url`` that a crawler followed.
    Returns one row per input row: ``page_id, host, path, rule, verdict`` and ``inherited``, whether the verdict came from
    an alias. A page's own rule decides; else an allow among its aliases, else a block among them; else it is allowed.

    A null address or one without ``://`` has an empty host and path, no aliases, and is allowed. Addresses that differ in
    scheme or fragment are the same. Null HTML holds no links. Rows that repeat an id or address are judged each. Other
    columns are ignored; an empty table returns no rows.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    decisions = staged(alias_decisions(links, rules), "alias-decisions")
    own = with_rule(pages.select("page_id", "url"), rules).withColumn("address", _address(F.col("url")))
    return (own.join(decisions, "address", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"),
                    (F.col("action").isNull() & F.col("inherited").isNotNull()).alias("inherited")))
