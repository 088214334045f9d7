"""Allow or block pages using host and path rules, for rule lists of any size.

Each URL is expanded into the `host suffix + path prefix` expressions that a rule could match. These are joined
to the rules on the first four bytes of their digests. The prefix table is small enough to broadcast even for
millions of rules, and filters out nearly all expressions. The remaining candidates are verified on the full digest.

Only verified matches are shuffled. They are aggregated by a key made of the longest host suffix and path prefix that
any rule can match. Pages are then joined to the materialized verdicts on that key, using a broadcast join if the
verdicts are small and otherwise a skew-aware join that avoids shuffling hot keys.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.corpus import sanitize_text
from wardtally.operators.skew import lookup_join
from wardtally.sources.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_PREFIX_KEYS = ["host_end", "path_start"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `host` and `path` with its best matching `rule` and `verdict`.

    A rule (`host`, `path`, `verdict`) matches pages on its host or any subdomain whose path starts with the rule's.
    The longest rule takes precedence; ties go to block rules, then to the alphabetically last rule. Unmatched
    pages get a null rule and the `default` verdict. A rule without a path matches every path, and one without a
    host or a verdict is ignored.

    A URL that is null or lacks `://` has an empty host and path. The number of expressions per URL is bounded by the
    rules' distinct host and path sizes, regardless of URL length. IDs are passed through unchanged, duplicate rows
    are preserved, other columns are ignored, and either input may be empty.
    """
    host, path = (
        F.regexp_extract(sanitize_text(pages, "url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    with workspace() as store:
        ruleset = store(_normalize_rules(rules), "url-rules")
        prefixes = store(ruleset.select("prefix").distinct(), "url-prefixes")
        label_counts, path_lengths = map(
            sorted,
            ruleset.agg(
                F.collect_set("host_labels"), F.collect_set("path_length")
            ).first(),
        )
        join_keys = F.substring_index(
            "host", ".", -max(label_counts, default=0)
        ), F.left("path", F.lit(max(path_lengths, default=0)))
        urls = urls.withColumns(dict(zip(_RULE_PREFIX_KEYS, join_keys)))

        precedence = F.struct(
            F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
        )
        top_rules = ruleset.groupBy("digest").agg(F.max(precedence).alias("precedence"))
        candidates = lookup_join(
            _generate_url_expressions(urls, label_counts, path_lengths),
            prefixes,
            ["prefix"],
            "left_semi",
        )
        matches = lookup_join(candidates, store(top_rules, "url-digests"), ["digest"])
        verdicts = matches.groupBy(*_RULE_PREFIX_KEYS).agg(
            F.max("precedence").alias("winner")
        )
        verdicts = materialize(
            verdicts.select(*_RULE_PREFIX_KEYS, "winner.rule", "winner.verdict"),
            "url-verdicts",
        )
    return lookup_join(urls, verdicts, _RULE_PREFIX_KEYS, "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(sanitize_text(rules, "host"))
    path = sanitize_text(rules, "path")
    return rules.filter((host != "") & rules["verdict"].isNotNull()).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
        *_digests(F.concat(host, path)),
    )


def _generate_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash suffix/prefix combinations, using only sizes found in the rules. The longest rule bounds their number."""
    host, path = map(F.col, _RULE_PREFIX_KEYS)
    host_sizes, path_sizes = (
        F.lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    host_suffixes = F.transform(
        host_sizes, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    path_prefixes = F.transform(path_sizes, lambda n: F.left(path, n))
    return (
        urls.withColumn("suffix", F.explode(F.array_distinct(host_suffixes)))
        .withColumn("beginning", F.explode(F.array_distinct(path_prefixes)))
        .select(*_RULE_PREFIX_KEYS, *_digests(F.concat("suffix", "beginning")))
    )


def _digests(expression: Column) -> list[Column]:
    sha_hex = F.sha2(expression, 256)
    return [
        F.conv(F.substring(sha_hex, 1, 8), 16, 10).cast("long").alias("prefix"),
        F.unhex(sha_hex).alias("digest"),
    ]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
