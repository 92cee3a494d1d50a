"""URL allowlist and blocklist matching on host and path rules, implemented entirely in Spark SQL.

Each URL is expanded into the host suffix and path prefix combinations that could match a rule. These are joined
to the rules on a SHA-256 prefix, which keeps the join key short regardless of list size. Matches are then verified
against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.keys import left_join_skewed, repeat_rows
from riskloom.llm.words import ascii_lower
from riskloom.operators.frames import with_columns_evaluated_once
from riskloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
PREFIX_BYTES = 4
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first '://' and the next '/', '?' or '#'. Empty without '://'."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to the first '?' or '#'."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _with_digest(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    df = with_columns_evaluated_once(df, digest=F.unhex(F.sha2(expression, 256)))
    return df.withColumn("prefix", F.substring("digest", 1, prefix_bytes))


def _build_lookup_keys(
    max_host_labels: int, last_chars_by_length: dict[int, str]
) -> Column:
    """Build an array of lookup keys by combining each host suffix with each candidate path prefix.

    Suffixes have at most ``max_host_labels`` labels. Prefixes must match a rule path's length and last character.
    """
    host, path = F.col("host"), F.col("path")
    host_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index(host, ".", -count)
                for count in range(1, max_host_labels + 1)
            )
        )
    )
    path_ends = F.array(
        *(
            F.struct(F.lit(length).alias("at"), F.lit(chars).alias("last"))
            for length, chars in last_chars_by_length.items()
        )
    )

    def matches_path_end(path_end: Column) -> Column:
        return (F.length(path) >= path_end["at"]) & path_end["last"].contains(
            F.right(F.left(path, path_end["at"]), F.lit(1))
        )

    def build_keys_for_prefix(path_end: Column) -> Column:
        return F.transform(
            host_suffixes, lambda suffix: F.concat(suffix, F.left(path, path_end["at"]))
        )

    return F.flatten(
        F.transform(F.filter(path_ends, matches_path_end), build_keys_for_prefix)
    )


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's ``page_id``, URL ``host`` and ``path``, best matching ``rule`` and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by longer host, then block over allow.
    Unmatched rows get a null rule and the ``default`` verdict. This includes null URLs and URLs without '://',
    whose host and path are empty.

    Rules without a host or verdict are ignored. A rule's path must be empty (null is treated as empty) or start
    with '/'. Ids may be null or duplicated.
    """
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    # Collect only one row per distinct path length, regardless of the number of rules.
    rule_stats = rules.groupBy(F.length("path").alias("length")).agg(
        F.concat_ws("", F.collect_set(F.right("path", F.lit(1)))).alias("last"),
        F.max(F.regexp_count("host", F.lit(r"\.")) + 1).alias("labels"),
        F.every(
            F.col("verdict").isin(ALLOW, BLOCK) & F.left("path", F.lit(1)).isin("", "/")
        ).alias("valid"),
    )
    rule_stats = rule_stats.collect()
    if not all(row.valid for row in rule_stats):
        raise ValueError(
            f"A rule must '{ALLOW}' or '{BLOCK}', and its path must be empty or start with '/'."
        )
    max_host_labels = max((row.labels for row in rule_stats), default=1)
    last_chars_by_length = {row.length: row.last for row in rule_stats} or {0: ""}

    rule_key = F.concat("host", "path")
    # Struct fields are in order of precedence. 'block' sorts after 'allow'.
    ranked_rule = F.struct(
        F.length(rule_key).alias("length"),
        F.length("host").alias("depth"),
        "verdict",
        rule_key.alias("rule"),
    )
    rules_by_prefix = _with_digest(rules, rule_key, prefix_bytes).groupBy("prefix")
    rules_by_prefix = rules_by_prefix.agg(
        F.collect_set(F.struct("digest", ranked_rule.alias("ranked"))).alias("listed")
    )

    urls = with_columns_evaluated_once(
        pages.select("page_id", "url"),
        host=url_host(F.col("url")),
        path=url_path(F.col("url")),
    )
    page_keys = ["page_id", "host", "path"]
    candidates = urls.select(
        *page_keys,
        F.posexplode_outer(
            _build_lookup_keys(max_host_labels, last_chars_by_length)
        ).alias("position", "expression"),
    )
    candidates = _with_digest(candidates, F.col("expression"), prefix_bytes).drop(
        "expression"
    )
    matching_rules = F.filter(
        "listed", lambda entry: entry["digest"] == F.col("digest")
    )["ranked"]
    verdicts = (
        left_join_skewed(
            candidates, materialize(rules_by_prefix, "url-rules"), "prefix", "page_id"
        )
        .groupBy(*page_keys)
        .agg(
            F.max(F.array_max(matching_rules)).alias("best"),
            F.expr("count_if(zeroifnull(position) = 0) AS copies"),
        )
        .select(
            *page_keys,
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            "copies",
        )
    )
    return repeat_rows(verdicts, "copies")
