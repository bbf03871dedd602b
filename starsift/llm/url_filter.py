"""Apply allow and block rules to URLs without joining the pages to the rules.

A URL has one candidate rule per parent domain, path length and verdict. The candidate keys of all
pages form the universe of a Bloom filter cascade, which is then probed map-side.

A cascade is broadcast, so its rule count is capped. Larger rule sets are split into shards, whose
cascades are applied sequentially.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import ascii_lower
from starsift.llm.batches import to_list_array, lengths_to_offsets
from starsift.llm.bloom_cascade import (
    BloomLevel,
    build_cascade,
    hash_key,
    cascade_contains,
)
from starsift.plans.staging import stage

ALLOW, BLOCK = "allow", "block"

# Each rule adds about 4 bytes to a cascade over a trillion keys, and under 10 for any universe.
RULES_PER_CASCADE = 10_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``, or empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _candidate_rules(max_labels: int, rule_specs: Sequence[tuple[int, str]]) -> Column:
    """Generate all rules matching ``labels`` and ``path`` for each (path length, verdict) spec."""
    depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    domains = F.transform(depths, lambda n: F.array_join(F.slice("labels", -n, n), "."))
    lengths, verdicts = (F.lit([spec[i] for spec in rule_specs]) for i in (0, 1))
    specs = F.arrays_zip(lengths, verdicts).cast(
        "array<struct<length: int, verdict: string>>"
    )
    valid_specs = F.filter(specs, lambda spec: spec["length"] <= F.length("path"))

    def build_rule(domain: Column, spec: Column) -> Column:
        return F.struct(
            (F.length(domain) + spec["length"]).alias("length"),
            F.length(domain).alias("host_length"),
            spec["verdict"].alias("verdict"),
            domain.alias("host"),
            F.left("path", spec["length"]).alias("path"),
        )

    return F.flatten(
        F.transform(
            domains,
            lambda domain: F.transform(
                valid_specs, lambda spec: build_rule(domain, spec)
            ),
        )
    )


def _rule_key(rule: Column) -> Column:
    return hash_key(rule["verdict"], rule["host"], rule["path"])


def _probe_cascade(keys: Column, cascade: Sequence[BloomLevel]) -> Column:
    @F.arrow_udf("array<boolean>")
    def check_membership(key_lists: pa.Array) -> pa.Array:
        flat_keys = pa.RecordBatch.from_struct_array(key_lists.flatten())
        return to_list_array(
            cascade_contains(flat_keys, cascade),
            lengths_to_offsets(key_lists.value_lengths().to_numpy()),
        )

    return check_membership(keys)


def _apply_rule_shard(
    pages: DataFrame, rules: DataFrame, candidates: Column, shard: int, n_shards: int
) -> DataFrame:
    """Update each page's ``best`` rule if this shard contains a higher-priority match."""

    def in_shard(rule: Column) -> Column:
        return F.pmod(F.hash(rule["host"], rule["path"]), F.lit(n_shards)) == shard

    shard_rules = rules.select(F.struct("*").alias("rule")).filter(
        in_shard(F.col("rule"))
    )
    rule_keys = shard_rules.select(_rule_key(F.col("rule")).alias("key")).select(
        "key.*"
    )
    pages_with_candidates = pages.withColumn("possible", F.filter(candidates, in_shard))
    candidate_keys = F.transform("possible", _rule_key)
    cascade = build_cascade(
        rule_keys, pages_with_candidates.select(F.inline(candidate_keys))
    )

    matched_rules = F.filter("possible", lambda _, i: F.col("listed")[i])
    return (
        pages_with_candidates.withColumn(
            "listed", _probe_cascade(candidate_keys, cascade)
        )
        .withColumn("best", F.greatest("best", F.array_max(matched_rules)))
        .select(*pages.columns)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest match wins,
    and URLs that match no rule get the ``default`` verdict.

    Ties are broken by longer host, then by block over allow. A URL that is null or has no ``://``
    gets an empty host and path. Long URLs are not truncated. Rules without a host or verdict are
    ignored, and a rule without a path covers the whole host. All page rows are returned, including
    duplicates and rows with a null ID. Extra columns are ignored. Either table may be empty.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isNotNull())
    if invalid_rule := rules.filter(~F.col("verdict").isin(ALLOW, BLOCK)).first():
        raise ValueError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {invalid_rule.verdict}"
        )
    n_rules, max_labels, rule_specs = rules.agg(
        F.count("*"),
        F.max(F.size(F.split("host", r"\."))),
        F.collect_set(F.struct(F.length("path"), "verdict")),
    ).first()
    n_shards = max(1, math.ceil(n_rules / RULES_PER_CASCADE))
    candidates = _candidate_rules(max_labels or 1, sorted(rule_specs))

    url = F.col(url_col).cast("string")
    result = pages.select(
        F.col(id_col).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ).withColumns({"labels": F.split("host", r"\."), "best": F.lit(None)})
    for shard in range(n_shards):
        # Stage between shards so that no task holds more than one cascade.
        result = _apply_rule_shard(
            stage(result) if shard else result, rules, candidates, shard, n_shards
        )
    return result.select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
