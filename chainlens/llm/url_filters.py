"""Allow and block verdicts for pages, carried along redirects and canonical links.

A page that no rule names may still be a known one under another address.
Redirects and canonical links tie addresses into groups, and a group takes
over the decisions that rules make about any of its members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.components import components

#: Verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: First labels of hosts that commonly redirect to the plain host.
HOST_ALIASES = ("www", "m")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ?, # or end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or NULL."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        inside = (host == name) | host.endswith(f".{name}")
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits.append(F.when(inside & path.startswith(f"/{start}"), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def attribute(tag: Column, name: str) -> Column:
    """The value of an attribute inside one tag, empty if absent."""
    return F.trim(F.regexp_extract(tag, rf"""(?is)\b{name}\s*=\s*["']?([^"'>]*)""", 1))


def resolved(target: Column, host: Column, path: Column) -> Column:
    """The address that a link target names on a page, with ``x`` for a scheme left out.

    A target without a host is taken from the page's host, one that starts with
    no slash from the page's folder; ``.`` and ``..`` are followed.
    """

    def step(walked: Column, part: Column) -> Column:
        back = F.slice(walked, 1, F.greatest(F.size(walked) - 1, F.lit(1)))
        return F.when(part == "..", back).when(part == ".", walked).otherwise(F.concat(walked, F.array(part)))

    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    parts = F.split(F.concat(folder, F.regexp_extract(target, r"(?s)^[^?#]*", 0)), "/")
    inside = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return (
        F.when(target.startswith("//"), F.concat(F.lit("x:"), target))
        .when(target.startswith("/"), F.concat(F.lit("x://"), host, target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.rlike("^[?#]"), F.concat(F.lit("x://"), host, path))
        .otherwise(F.concat(F.lit("x://"), host, inside))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) from a page's address to the one its canonical link or refresh tag names.

    ``pages`` has host, path and html.  A page without a host has no address
    and gives no link, as its targets may lie anywhere.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    moved = F.trim(F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'>]*)""", 1))
    target = F.explode(F.array(attribute(canonical, "href"), moved))
    found = pages.where("html is not null and host != ''").select("host", "path", target.alias("target")).where("target != ''")
    found = found.withColumn("url", resolved(F.col("target"), F.col("host"), F.col("path")))
    return found.where(host_of(F.col("url")) != "").select(
        F.concat("host", "path").alias("a"), F.concat(host_of(F.col("url")), path_of(F.col("url"))).alias("b")
    )


def judge_pages(
    df: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    redirects: DataFrame | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    host_aliases: Sequence[str] = HOST_ALIASES,
) -> DataFrame:
    """A verdict for every page: its own rule's, else that of its aliases, else allow.

    The longest rule that fits a page's host and path decides.  A page without
    one looks to the addresses that redirects (``redirects`` with columns
    source and target, if given), canonical links, refresh tags and host
    aliases tie it to: allow if a rule allows any of them, else block if a
    rule blocks any.  Returns page_id, host, path, rule and verdict; one row
    for each row of ``df``.  A NULL url or one without :// has an empty host
    and path.  Other columns are ignored.
    """
    address = F.col(f"`{url}`")
    pages = df.select(
        F.col(f"`{page_id}`").alias("page_id"),
        host_of(address).alias("host"),
        path_of(address).alias("path"),
        F.col(f"`{html}`").alias("html"),
    )
    links = declared_links(pages)
    bare = F.regexp_replace("host", rf"^(?:{'|'.join(host_aliases)})\.(?=[^.]+\.)", "") if host_aliases else F.col("host")
    links = links.unionByName(
        pages.where(bare != F.col("host")).select(F.concat("host", "path").alias("a"), F.concat(bare, "path").alias("b"))
    )
    if redirects is not None:
        ends = [F.concat(host_of(F.col(c)), path_of(F.col(c))).alias(n) for c, n in (("source", "a"), ("target", "b"))]
        links = links.unionByName(redirects.select(*ends).where("a != '' and b != ''"))
    groups = components(links)
    known = matching_rule(F.substring_index("node", "/", 1), F.expr("substring(node, length(substring_index(node, '/', 1)) + 1)"), rules)
    decided = (
        groups.withColumn("verdict", known["verdict"])
        .groupBy("component")
        .agg(F.min("verdict").alias("inherited"))  # allow sorts before block
        .where("inherited is not null")
    )
    inherited = groups.join(decided, "component").select(F.col("node").alias("address"), "inherited")
    own = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", "host", "path", own.alias("own"), F.concat("host", "path").alias("address"))
    return judged.join(inherited, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )
