"""URL filtering with allow and block rules. Blocks propagate to every alias of a blocked URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    raise_error,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from postlens.llm.components import connected_components
from postlens.llm.skew import group_size, skew_join
from postlens.llm.urls import extract_alias_links, normalize_url, url_host, url_path
from postlens.operators.lookup import lookup_join
from postlens.workspace import store

ALLOW, BLOCK = "allow", "block"

# Maximum number of labels in a DNS name, and therefore in a rule's host.
_MAX_LABELS = 127


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``host``, ``path``, matched ``rule`` and ``verdict`` per ``page_id, url, html`` row.

    A page that matches a rule (see `match_rules`) gets that rule's action, so an explicit allow is
    never overridden. An unmatched page is allowed unless one of its aliases is blocked. In that
    case ``alias_rule`` names the blocking rule, or the lexicographically smallest of several.

    Aliases are URLs connected transitively, in either direction, by canonical links, meta refresh
    redirects, and the ``source, target`` URLs of ``redirects``. They need not have been crawled.
    A url that is null or has no host matches no rule and has no aliases, and null html has no
    links. Null and duplicate ids pass through, and other columns are ignored.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = store(links, "aliases")
    crawled_urls = pages.select("page_id", "url", lit(True).alias("crawled"))
    linked_urls = links.select(
        explode(array("source", "target")).alias("url")
    ).distinct()
    urls = crawled_urls.unionByName(linked_urls, allowMissingColumns=True)
    urls_with_rules = store(
        match_rules(urls, rules).withColumn("address", normalize_url("url")), "judged"
    )

    alias_rules = store(_propagate_block_rules(urls_with_rules, links), "inherited")
    alias_rule = when(isnull("rule"), col("alias_rule"))
    fallback_action = when(alias_rule.isNotNull(), BLOCK).otherwise(ALLOW)
    return skew_join(
        urls_with_rules.filter("crawled"), alias_rules, "address", "page_id", "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("action", fallback_action).alias("verdict"),
        alias_rule.alias("alias_rule"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and its best matching ``rule`` and ``action``.

    ``rules`` has the columns ``action`` (allow or block), ``host`` and ``path``. A rule matches its
    host and all subdomains by path prefix, and its name is its host and path concatenated. The
    longest name takes precedence; ties go to allow rules, then to the lexicographically larger
    name. A null path is treated as empty, a rule without a host matches nothing, and an unknown
    action raises an error.

    Each path is truncated to the prefix lengths used by its domains' rules, and the prefixes serve
    as join keys. This scales to any number of rules, even for a single site.
    """
    rules = store(_rules_by_prefix(rules), "rules")
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    parsed_urls = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    host_paths = parsed_urls.groupBy("host", "path").agg(group_size())
    candidates = lookup_join(
        _explode_rule_join_keys(host_paths, store(prefix_lengths, "lengths")),
        rules,
        ["domain", "prefix"],
    )
    best_matches = candidates.groupBy(*host_paths.columns).agg(
        F.max("rule").alias("best")
    )

    join_key = concat("host", "path").alias("_place")
    # Keep unmatched keys only so that the skewed ones get salted.
    matched_or_skewed = best_matches.filter("best IS NOT NULL OR size > 1")
    rule_name = col("best.name").alias("rule")
    rule_lookup = store(
        matched_or_skewed.select(join_key, "size", rule_name, "best.action"), "ruled"
    )
    # Force a sort-merge join: this table grows with the URLs, but compresses well enough to look
    # small enough to broadcast.
    keyed_urls = parsed_urls.select("*", join_key)
    hinted_lookup = rule_lookup.hint("merge")
    return skew_join(
        keyed_urls, hinted_lookup, "_place", struct("*"), "left", sizes=rule_lookup
    ).drop("_place")


def _explode_rule_join_keys(
    host_paths: DataFrame, prefix_lengths: DataFrame
) -> DataFrame:
    """Explode each host and path into candidate ``domain, prefix`` keys; at least one row each."""
    depths = sequence(lit(1), least(size("labels"), lit(_MAX_LABELS)))
    domains = transform(depths, lambda n: array_join(F.slice("labels", -n, n), "."))
    with_labels = host_paths.withColumn("labels", split("host", r"\."))
    with_domains = with_labels.select(
        *host_paths.columns, explode(domains).alias("domain")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefix = explode_outer(
        transform(valid_lengths, lambda length: left("path", length))
    )
    return (
        lookup_join(with_domains, prefix_lengths, ["domain"])
        .withColumn("prefix", prefix)
        .drop("lengths")
    )


def _rules_by_prefix(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``domain, prefix``. ``rule`` is a struct that sorts by precedence."""
    is_valid_action = col("action").isin(ALLOW, BLOCK)
    action = when(is_valid_action, col("action")).otherwise(
        raise_error("a rule has an unknown action")
    )
    normalized = rules.select(
        action.alias("action"),
        url_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    rule_name = concat("domain", "prefix")
    rule = struct(
        F.length(rule_name).alias("length"),
        (col("action") == ALLOW).alias("allows"),
        rule_name.alias("name"),
        "action",
    )
    return (
        normalized.filter("domain != ''")
        .groupBy("domain", "prefix")
        .agg(F.max(rule).alias("rule"))
    )


def _propagate_block_rules(urls_with_rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``address``, its row count (``size``) and the minimum rule blocking any alias."""
    block_rule = F.min(when(col("action") == BLOCK, col("rule"))).alias("block")
    addresses = (
        urls_with_rules.filter(isnotnull("address"))
        .groupBy("address")
        .agg(block_rule, group_size())
    )
    components = connected_components(
        links.select(normalize_url("source"), normalize_url("target"))
    )
    with_component = addresses.join(
        components.toDF("address", "class"), "address", "left"
    )
    with_component = store(
        with_component.withColumn("class", coalesce("class", "address")), "classes"
    )

    component_rules = with_component.groupBy("class").agg(
        F.min("block").alias("alias_rule"), group_size()
    )
    # Keep unblocked groups only so that the skewed ones get salted.
    blocked_or_skewed = "alias_rule IS NOT NULL OR size > 1"
    component_rules = store(component_rules.filter(blocked_or_skewed), "blocked")
    alias_rules = skew_join(with_component, component_rules, "class", "address", "left")
    return alias_rules.select("address", "size", "alias_rule").filter(blocked_or_skewed)
