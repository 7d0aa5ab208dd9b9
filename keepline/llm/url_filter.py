"""Rule-based URL filtering, using a token index so that each URL is checked only against candidate rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    struct,
    when,
)

from keepline.llm.columns import lower_ascii
from keepline.operators.frames import broadcast_if_small
from keepline.operators.joins import join_lookup
from keepline.sources.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
RULES_DDL = "host string, path string, verdict string, priority int"

# Hostname keywords and path patterns that identify pages unsuitable as training text.
BLOCKED_HOST_WORDS = {
    "advertising": ("ads", "adserver", "track", "tracker"),
    "adult": ("adult", "escort", "porn", "xxx"),
    "gambling": ("bet", "bets", "betting", "casino", "poker", "slots"),
    "spam": ("linkfarm", "payday", "pills", "spam", "viagra"),
}
BLOCKED_PATHS = (
    "/wp-admin/",
    "/wp-login.php^",
    "*/checkout/",
    "*.apk^",
    "*.exe^",
    "*^replytocom=",
)

BLOCKED_PATTERNS = (
    *((f"*^{word}^*", "") for words in BLOCKED_HOST_WORDS.values() for word in words),
    *(("*", path) for path in BLOCKED_PATHS),
)

_URL_PARTS = "://([^/?#]*)(([^?#]*)[^#]*)"
_TOKEN = "[a-z0-9]+"
_WHOLE_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
_BOUNDARY = r"(?:[^A-Za-z0-9]|\A|\z)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return ``key_col``, ``host``, ``path`` and the best matching ``rule``, ``priority`` and ``verdict`` per page row.

    ``rules`` follows the ``RULES_DDL`` schema. A rule matches its host and all subdomains, case-insensitively, if the
    URL's path and query start with the rule's path. In both patterns, ``*`` matches any text and ``^`` matches a token
    boundary. Matching rules are ranked by highest priority, then longest pattern, then ``block`` verdict, then last in
    code point order.

    Each rule is indexed by the complete token in its pattern that occurs in the fewest URLs, so its regexes run only on
    those URLs. A rule with no complete token, such as ``*porn*``, runs on every URL. If the index is too large to
    broadcast, it is joined on token, and URLs with a skewed token are spread across several tasks.

    Unmatched URLs get a null rule and the ``default`` verdict. A URL that is null or lacks ``://`` gets an empty host
    and path. In a rule, a null host or path matches anything and a null priority defaults to 0. Rules with a null
    verdict are ignored. Null keys and duplicate rows are preserved, and URLs are never truncated. Empty input produces
    an empty result; other columns are not read.
    """
    host, request, path = (
        regexp_extract(coalesce(url_col, lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    urls = pages.select(key_col, lower_ascii(host), request, path).toDF(
        "key", "host", "request", "path"
    )
    tokens = regexp_extract_all(
        concat_ws(" ", "host", lower_ascii("request")), lit(_TOKEN), 0
    )
    urls = urls.withColumn("tokens", array_distinct(tokens))
    rule_index = checkpoint(
        index_rules(rules, urls.select(explode("tokens").alias("token")))
    )

    # Add an empty token to match rules with no complete token, and a null sentinel to preserve and count input rows.
    probes = urls.withColumn(
        "token", explode(concat(array(lit(None), lit("")), "tokens"))
    ).drop("tokens")
    join_condition = regexp_like("host", "host_regex") & regexp_like(
        "request", "path_regex"
    )
    precedence = struct(
        "priority", length("rule"), col("verdict") == BLOCK, "rule", "verdict"
    )
    is_matched = isnotnull("rule")
    best_matches = (
        join_lookup(
            probes,
            rule_index,
            ["token"],
            struct("key", "host", "request"),
            "left",
            condition=join_condition,
        )
        .filter(is_matched | isnull("token"))
        .groupBy("key", "host", "request", "path")
        .agg(
            F.max(when(is_matched, precedence)).alias("winner"),
            count_if(isnull("token")).alias("rows"),
        )
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    output_cols = [
        col("key").alias(key_col),
        "host",
        "path",
        "winner.rule",
        "winner.priority",
        verdict,
    ]
    return best_matches.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        output_cols
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return the deduplicated rules, each with its regexes and its least frequent ``token`` in ``url_tokens``."""
    patterns = rules.filter(isnotnull("verdict")).select(
        lower_ascii(coalesce("host", lit("*"))).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
        coalesce("priority", lit(0)).alias("priority"),
    )
    tokens = regexp_extract_all(
        concat("host", lit(" "), lower_ascii("path"), lit("*")), lit(_WHOLE_TOKEN), 0
    )
    rule_tokens = patterns.withColumn("token", explode_outer(tokens))
    candidate_tokens = broadcast_if_small(rule_tokens.select("token"))
    # Spark pushes a broadcast semi join below the aggregation. Otherwise, counting first avoids common-token skew.
    token_counts = (
        url_tokens.groupBy("token").count().join(candidate_tokens, "token", "left_semi")
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(patterns.columns)
        .agg(coalesce(F.min(sort_key)["token"], lit("")).alias("token"))
        .select(
            "token",
            concat("host", "path").alias("rule"),
            "verdict",
            "priority",
            _wildcard_to_regex(col("host"), r"(?:\A|\.)", r"\z").alias("host_regex"),
            _wildcard_to_regex(col("path"), r"\A", "").alias("path_regex"),
        )
    )


def _wildcard_to_regex(pattern: Column, start_anchor: str, end_anchor: str) -> Column:
    """Convert a wildcard pattern to a regex. A leading or trailing ``*`` drops that anchor to avoid backtracking."""
    escaped = regexp_replace(btrim(pattern, lit("*")), r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(replace(escaped, lit("*"), lit(".*?")), lit("^"), lit(_BOUNDARY))
    anchors = when(~pattern.startswith("*"), start_anchor), when(
        ~pattern.endswith("*"), end_anchor
    )
    return concat_ws("", lit("(?s)"), anchors[0], body, anchors[1])
