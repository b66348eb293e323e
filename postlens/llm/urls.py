"""URL parsing and normalization, and extraction of canonical links and meta refresh redirects."""

import html
import re
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
)

from postlens.llm.runtime import map_batches, sanitize_utf8

# Tracking parameters identify the traffic source and do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"&(?:utm_[a-z]+|fbclid|gclid|msclkid)=[^&]*"
# Comments and scripts are matched only so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host (after the first ``://``, up to any of ``/?#``), or ''."""
    host = _extract_url_part(url, r"://([^/?#]*)")
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or ''."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment. Return null if no host."""
    host = regexp_replace(nullif(url_host(url), lit("")), r":(?:80|443)\z", "")
    parameters = concat(lit("&"), _extract_url_part(url, r"://[^?#]*\??([^#]*)"))
    query = substring(
        regexp_replace(parameters, _TRACKING_PARAM_PATTERN, ""), 2, 2**31 - 2
    )
    return concat(host, regexp_replace(url_path(url), r"\A\z", "/"), lit("?"), query)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``source, target`` for every canonical link and meta refresh anywhere in the html.

    Candidate tags are extracted in the JVM. Python only parses their attributes and resolves URLs.
    """

    def resolve_batch(batch: pa.RecordBatch) -> dict:
        targets = map(
            _resolve_target_url, batch["url"].to_pylist(), batch["tag"].to_pylist()
        )
        return {"source": batch["url"], "target": pa.array(targets, pa.string())}

    tags = pages.select(
        "url", explode(regexp_extract_all("html", lit(_TAG_PATTERN))).alias("tag")
    )
    candidates = tags.filter(
        isnotnull("url") & col("tag").rlike("(?i)canonical|refresh")
    )
    sanitized = candidates.select(sanitize_utf8("url"), sanitize_utf8("tag"))
    return map_batches(
        sanitized, resolve_batch, "source string, target string"
    ).dropna()


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _resolve_target_url(url: str, tag: str) -> str | None:
    attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(tag))
    attributes = {
        name.lower(): _unescape("".join(values)) for name, *values in attribute_matches
    }
    target = None
    if (
        "link" in attributes
        and "canonical" in attributes.get("rel", "").lower().split()
    ):
        target = attributes.get("href")
    elif "meta" in attributes and attributes.get("http-equiv", "").lower() == "refresh":
        match = _REFRESH_PATTERN.match(attributes.get("content", ""))
        target = match and match[1]
    try:
        return urljoin(url, target.strip()) if target else None
    except ValueError:
        return None


def _unescape(value: str) -> str:
    """Unescape only semicolon-terminated HTML entities, to preserve ``&copy=1`` in a query."""
    return re.sub(r"&#?\w+;", lambda match: html.unescape(match[0]), value)
