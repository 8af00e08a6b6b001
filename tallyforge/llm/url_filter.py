"""Rule-based URL filtering that propagates a block to every alias of a blocked URL."""

import html
import re
from collections.abc import Iterator
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.components import connected_components
from tallyforge.operators.python_steps import convert_rows
from tallyforge.operators.skew import broadcast_if_small, lookup_join
from tallyforge.workspace import stored

RULES_SCHEMA = "action STRING, host STRING, path STRING"
ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that track the traffic source and never affect page content.
TRACKING_PARAMETER_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)|<(?P<tag>link|meta)\b(?P<attributes>[^<>]*)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH_TARGET = re.compile(r"""[;,]\s*url\s*=\s*['"]?([^'"]+)""", re.IGNORECASE)


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalize URL variants that typically redirect to each other to the same key; null if the URL has no host.

    Strips the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"^www\.|:(80|443)$", ""), F.lit("")
    )
    params = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    return F.concat(
        host,
        F.regexp_replace(extract_path(url), "/$", ""),
        F.lit("?"),
        F.array_join(content_params, "&"),
    )


def _extract_alias_targets(page_html: str) -> Iterator[str]:
    for element in _MARKUP.finditer(page_html):
        matches = _ATTRIBUTE.findall(element["attributes"] or "")
        attributes = {
            name.lower(): html.unescape("".join(value)) for name, *value in matches
        }
        if "canonical" in attributes.get("rel", "").lower().split():
            yield attributes.get("href", "")
        elif attributes.get("http-equiv", "").lower() == "refresh":
            yield from _REFRESH_TARGET.findall(attributes.get("content", ""))


def _resolve_url(base: str, target: str) -> str | None:
    try:
        return urljoin(base, target.strip())
    except ValueError:
        return None


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url, target`` for each canonical link and meta refresh in ``url, html``, resolving relative targets.

    Markup in comments and scripts is ignored. Nulls and unparseable targets produce no edge.
    """

    def extract_targets(url: str, page_html: str) -> dict:
        return {
            "url": url,
            "targets": [
                _resolve_url(url, target)
                for target in _extract_alias_targets(page_html)
            ],
        }

    candidates = pages.select("url", "html").filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    extracted = convert_rows(
        candidates,
        ["url", "html"],
        extract_targets,
        "url STRING, targets ARRAY<STRING>",
    )
    return extracted.select(
        "url", F.explode(F.array_compact("targets")).alias("target")
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host, path, rule, allowed`` with the longest matching rule, omitting unmatched URLs.

    Each URL is joined on its host's domain suffixes, then only on path prefixes of a length that has a rule in that
    domain. This avoids comparing a URL against every rule, even when many rules share a host.
    """
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    keys = [
        _lower_ascii("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    ]
    decisions = stored(
        valid_rules.groupBy(*keys).agg(
            F.bool_or(F.col("action") == ALLOW).alias("allowed")
        ),
        "url-rules",
    )
    lengths = decisions.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = decisions.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    candidates = urls.withColumn("domain", F.explode(domains)).join(
        broadcast_if_small(lengths), "domain"
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    matches = candidates.withColumn("prefix", F.explode(prefixes)).join(
        broadcast_if_small(decisions), ["domain", "prefix"]
    )
    rule = F.concat("domain", "prefix")
    best = F.max(F.struct(F.length(rule), "allowed", rule.alias("rule"))).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best)
        .select("host", "path", "best.rule", "best.allowed")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict, blocked_alias`` for every row of ``page_id, url``.

    A rule (``RULES_SCHEMA``) matches its host and all subdomains by path prefix. The longest match takes precedence,
    with ties resolved in favour of allow. Rules with an unknown action or no host are ignored.

    ``aliases`` (``url, target``) holds redirects and canonical links. URLs connected by them, in either direction and
    even through uncrawled URLs, are equivalent, as are URLs with the same :func:`normalize_url` key. A URL with no
    matching rule is blocked if an equivalent URL is, and that URL is reported in ``blocked_alias``. An explicit allow
    is never overridden. Everything else is allowed, including null and malformed URLs. Duplicate rows and null ids
    are evaluated like any other row, and empty input produces empty output.
    """
    aliases = stored(aliases.select("url", "target"), "url-aliases")
    crawled = pages.select("page_id", "url", F.lit(True).alias("crawled"))
    alias_urls = aliases.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    parts = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "node": normalize_url("url"),
    }
    urls = stored(
        crawled.unionByName(alias_urls, allowMissingColumns=True).withColumns(parts),
        "urls",
    )

    with_rules = lookup_join(
        urls, _match_longest_rules(urls.select("host", "path"), rules), ["host", "path"]
    )
    components = connected_components(
        aliases.select(
            normalize_url("url").alias("a"), normalize_url("target").alias("b")
        )
    )
    clustered = lookup_join(with_rules, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    clustered = stored(clustered, "url-classes")

    blocked = (
        clustered.filter(~F.col("allowed"))
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )
    annotated = lookup_join(clustered.filter("crawled"), blocked, ["component"])
    is_allowed = F.coalesce("allowed", F.col("blocked_alias").isNull())
    verdict = F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict")
    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias")).alias(
        "blocked_alias"
    )
    return annotated.select(
        "page_id", "url", "host", "path", "rule", verdict, blocked_alias
    )
