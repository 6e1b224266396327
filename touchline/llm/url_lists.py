"""Point-in-time classification of captured URLs against blocklists and allowlists.

Domain ownership changes, so current lists do not apply to older crawls. The timestamped entries of each list and
pattern are converted to consecutive validity intervals, and an as-of join finds the one active at fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    asc_nulls_first,
    btrim,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
    trim,
    when,
)

from touchline.functions.sql import to_columns
from touchline.llm.corpus import (
    materialise_side_table,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from touchline.operators.joins import lookup
from touchline.operators.ordering import OrderedGroups
from touchline.sources.scratch import materialize, materialize_with_metrics

# In ascending order of precedence for entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_RULE_KEY = ["list_name", "pattern"]

_SCHEME_AND_USER = r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
_HOST_AND_PORT = r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?"
_URL_PATTERN = _SCHEME_AND_USER + _HOST_AND_PORT + r"(/[^?#]*+)?(?:[?#]|\s*+$)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without leading or trailing wildcards and dots, or null if the URL has no host."""
    return nullif(
        btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*.")), lit("")
    )


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(trim(regexp_extract(url, _URL_PATTERN, 2)), "/"), "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the history of each `list_name` and `pattern`: 1-based `version`, `action`, `valid_from` and `valid_to`.

    An entry has a `list_name`, a `pattern`, one of the `ACTIONS`, a `listed_at` timestamp and an optional
    `expires_at`. A pattern is a domain, which also matches its subdomains, with an optional path, which also matches
    its subpaths. An entry is valid from `listed_at` until, but not including, its expiry or the next entry for the
    same list and pattern; `valid_to` is null if there is neither.

    Entries without a host, a timestamp or a known action are ignored. A null list name is treated as empty. Timestamp
    ties go to the action that comes last in `ACTIONS`, then to the latest expiry.
    """
    pattern = col("pattern")
    normalised = entries.filter(
        extract_host(pattern).isNotNull() & col("action").isin(*ACTIONS)
    ).select(
        expr("coalesce(string(list_name), '') AS list_name"),
        concat_ws("/", extract_host(pattern), _extract_path_segments(pattern)).alias(
            "pattern"
        ),
        *to_columns(
            "action",
            valid_from="timestamp(listed_at)",
            expires_at="timestamp(expires_at)",
        ),
        array_position(lit(list(ACTIONS)), col("action")).alias("force"),
    )
    top_entry = "max(struct(force, action, expires_at IS NULL AS lasting, expires_at))"
    changes = (
        normalised.filter("valid_from IS NOT NULL")
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(*to_columns(entry=top_entry))
    )
    history = OrderedGroups(materialize(changes), _RULE_KEY, ["valid_from"])
    return history.following(
        history.number(history.rows, "version"), ["valid_from"], "next"
    ).selectExpr(
        *_RULE_KEY,
        "version",
        "entry.action",
        "valid_from",
        "least(entry.expires_at, next.valid_from) AS valid_to",
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the `host`, the `verdict` and the highest-precedence matching entry to each capture (`url`, `fetched_at`).

    The `n_entries` entries matching the URL at fetch time are ranked by longest domain, then longest path, then
    block before allow, then list name. The verdict is "blocked", "allowed" or "unlisted", or "unknown" if the capture
    has no host or no timestamp. The top-ranked entry is returned as `list_name`, `pattern`, `valid_from` and
    `valid_to`. See `build_validity_intervals` for the schema of `entries`.

    Duplicate rows get the same result. Other columns pass through unless their names collide with an output column.
    URLs may be of any length. Empty `captures` gives an empty result; with empty `entries`, nothing is listed.
    """
    rows = wrap_rows(captures, "string(url) AS url", "timestamp(fetched_at) AS time")
    with workspace(captures.sparkSession) as persist:
        intervals, max_depths = materialize_with_metrics(
            build_validity_intervals(entries),
            "coalesce(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1) AS labels",
            "coalesce(max(size(split(pattern, '/'))) - 1, 0) AS segments",
        )
        probes = _explode_candidate_patterns(
            rows.select("url", "time").dropna().distinct(), **max_depths
        )
        rules = materialise_side_table(
            intervals.filter("version = 1").select(*_RULE_KEY),
            "4 + length(list_name || pattern) div 8",
        )
        latest = _join_as_of(lookup(probes, rules, "pattern"), intervals)
        active = latest.filter(
            "action <> 'remove' AND (valid_to IS NULL OR time < valid_to)"
        )
        precedence = "-length(substring_index(pattern, '/', 1)), -length(pattern), action <> 'block'"
        top_entry = f"min(struct({precedence}, list_name, pattern, action, valid_from, valid_to))"
        decisions = persist(
            active.groupBy("url", "time").agg(
                *to_columns(n_entries="count(*)", decider=top_entry)
            )
        )

    host = extract_host(col("url"))
    action = col("decider.action")
    verdict = (
        when(host.isNull() | col("time").isNull(), "unknown")
        .when(action == "block", "blocked")
        .when(action == "allow", "allowed")
        .otherwise("unlisted")
    )
    return unwrap_rows(
        lookup(rows, decisions, ["url", "time"], "left"),
        host=host,
        verdict=verdict,
        n_entries=expr("coalesce(n_entries, 0)"),
        **{
            name: col("decider")[name]
            for name in (*_RULE_KEY, "valid_from", "valid_to")
        },
    )


def _explode_candidate_patterns(
    captures: DataFrame, labels: int, segments: int
) -> DataFrame:
    """Explode each capture into every `pattern` that could match it, up to the maximum listed domain and path depth."""
    parsed = captures.withColumns(
        {"host": extract_host(col("url")), "path": _extract_path_segments(col("url"))}
    )
    suffixes = f"array_distinct(transform(sequence(1, {labels}), n -> substring_index(host, '.', -n)))"
    is_ip_address = "host RLIKE '^[0-9.]++$' OR startswith(host, '[')"
    domains = parsed.filter("host IS NOT NULL").selectExpr(
        "*", f"explode(IF({is_ip_address}, array(host), {suffixes})) AS domain"
    )
    prefixes = f"transform(sequence(0, least(size(path), {segments})), n -> concat_ws('/', domain, slice(path, 1, n)))"
    return domains.selectExpr("url", "time", f"explode({prefixes}) AS pattern")


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the latest interval of its list and pattern that starts at or before its `time`.

    Probes and changes are unioned and sorted, so the running count of changes gives the current version. The cost per
    pattern is the sum of its probes and changes, not their product, and hot keys are range-partitioned across tasks.
    """
    changes = intervals.selectExpr(
        *_RULE_KEY, "valid_from AS time", "string(NULL) AS url"
    )
    timeline = OrderedGroups(
        materialize(probes.unionByName(changes)),
        _RULE_KEY,
        ["time", asc_nulls_first("url")],
    )
    versioned = timeline.running_totals(timeline.rows, {"version": "int(url IS NULL)"})
    return lookup(
        timeline.finish(versioned).filter("url IS NOT NULL"),
        intervals,
        [*_RULE_KEY, "version"],
    )
