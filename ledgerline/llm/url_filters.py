"""Judge page addresses by host and path rules, and pass blocks on to aliases.

Pages name their aliases themselves: a canonical link or an immediate refresh
in the html says that two addresses lead to the same page. Such addresses form
one component, and a block that a rule puts on one of them holds for all that
no rule speaks about. An allow rule in the component takes precedence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm.components import connected_components

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK_TAG = r"(?is)<link\s[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?is)<meta\s[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_BASE_TAG = r"(?is)<base\s[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for a host, its subdomains and paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       _A_TO_Z, _A_TO_Z.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct(name, verdict)``; null if none fits."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    choices = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
               for r in longest_first]
    return F.coalesce(*choices)


@F.udf(StringType())
def _resolved(url: str, base: str, target: str) -> str | None:
    """Full address of a relative target; null if one of the addresses is malformed."""
    try:
        return urljoin(urljoin(url, base), target)
    except ValueError:
        return None


def alias_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for every page whose html names a canonical address or refreshes to one.

    Relative targets are resolved against the page's base address, which is its own url
    unless the html names another.
    """
    def named(tag: str, attribute: str) -> Column:
        return F.regexp_replace(F.regexp_extract(F.regexp_extract("html", tag, 0), attribute, 1), "&amp;", "&")

    found = F.array(*(F.struct(named(_BASE_TAG, _HREF).alias("base"), target.alias("target"))
                      for target in (named(_LINK_TAG, _HREF), named(_REFRESH_TAG, _REFRESH_URL))))
    links = (pages.where("url is not null and html is not null")
             .select("url", F.inline(found)).where("target <> ''"))
    full = F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    return (links.withColumn("target", F.when(full, F.col("target")).otherwise(_resolved("url", "base", "target")))
            .where("target like '%://%' and target <> url").select("url", "target"))


def judge_urls(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``redirects`` may add ``(url, target)`` links known from elsewhere. Returns
    one row per input row: ``page_id, host, path, rule, verdict, component``.

    ``verdict`` is that of the longest fitting rule. Without one, it is "block"
    if a page or link target of the same component is blocked by a rule and none
    is allowed by one, else "allow". ``component`` is null for an address without
    links. Null urls and ones without ``://`` have an empty host and path, and
    fit no rule. An empty table gives an empty table.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    groups = connected_components(links, "url", "target").toDF("url", "component")

    rule = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    blocked = (groups.select("component", rule["verdict"].alias("verdict"))
               .groupBy("component").agg(
                   (F.max(F.coalesce(F.col("verdict") == "block", F.lit(False)))
                    & ~F.max(F.coalesce(F.col("verdict") == "allow", F.lit(False)))).alias("blocked")))
    aliases = groups.join(blocked, "component")

    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path")).withColumn(
        "fit", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "url", "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"),
        "component")


def parse_rules(lines: list[str]) -> list[Rule]:
    """Rules from lines such as ``block example.com/en/``."""
    def rule(line: str) -> Rule:
        verdict, address = line.split()
        host, slash, path = address.partition("/")
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule starts with allow or block: {line!r}")
        return Rule(verdict, host.lower(), slash + path)

    return reduce(lambda found, line: [*found, rule(line)], lines, [])
