"""Entity resolution for teams: detect records that probably represent the same club under different ids.

A pair must meet three conditions.

- Similar names. Words match if they are equal, differ by one typo, or one abbreviates the other, and are weighted
  by inverse frequency across teams. A reserve side never matches its first team.
- Overlapping contexts. A context ("circle" in column names) is a season's roster or one team's opponents; the latter
  also links records across seasons of a league. Contexts much larger than a league are down-weighted by size.
- Compatible schedules. The teams have no fixture against each other and rarely play different opponents on one day.

Every pair that can meet the first two conditions is scored. Candidates come from a self-join with word and context
as the blocking key, so teams with a very common name are only paired within leagues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchline.functions.dates import to_utc_date
from touchline.functions.names import (
    is_fuzzy_match,
    is_abbreviated,
    tokenise_name,
    extract_squad_markers,
    spelling_variants,
)
from touchline.functions.sql import to_columns
from touchline.operators.joins import lookup, materialise_filter_keys
from touchline.operators.merge import earliest
from touchline.operators.sides import explode_match_sides
from touchline.schema import League
from touchline.sources.scratch import materialize
from touchline.sources.tables import (
    read_archive,
    read_stored_tables,
    union_with_archive,
)

# Contexts with up to this many teams have weight 1; larger ones have weight LEAGUE_SIZE / size.
LEAGUE_SIZE = 100

# Name similarity multipliers, applied respectively when a word has a typo, when both names have an unmatched word,
# and when both the short names and the abbreviations differ.
TYPO_FACTOR = 0.75
OWN_WORDS_FACTOR = 0.75
OTHER_LABELS_FACTOR = 0.5

# Maximum number of days on which duplicates may have different opponents, to tolerate incorrect dates.
MAX_SCHEDULE_CONFLICTS = 2

_CONTEXT_KEY = ["is_season", "circle_id"]
_PAIR_KEY = ["team_id", "original_id"]


def find_probable_duplicates(
    league: League, least_similarity: float = 0.6, least_overlap: float = 0.1
) -> DataFrame:
    """Return each probable duplicate with its best-matching original record and the supporting metrics.

    The original is the record with the lower id, except that stored records take precedence over archived ones if
    `league.teams` has an `is_archived` column. `circle_overlap` is the weight of the shared contexts divided by the
    smaller of the two records' total context weights, with a minimum denominator of 1. `score` is `circle_overlap`
    times `name_similarity`. If candidates for the same original have played each other, only the best is kept.
    """
    words = materialize(
        league.teams.selectExpr(
            "id AS team_id", f"posexplode({tokenise_name('name')}) AS (place, word)"
        )
    )
    fixtures = explode_match_sides(league.matches, "utc_date").filter(
        "team_id <> opponent_id"
    )
    members = materialize(_build_team_contexts(league.season_teams, fixtures))
    profiles = materialize(_build_team_profiles(league.teams, words, members))

    opponent_pairs = members.filter("NOT is_season").selectExpr(
        "team_id", "circle_id AS original_id"
    )
    candidates = _candidates(words, members, least_overlap).join(
        opponent_pairs, _PAIR_KEY, "anti"
    )
    name_matches = materialize(_compare_names(candidates, profiles)).filter(
        f"name_similarity >= {least_similarity}D"
    )
    scored = materialize(
        name_matches.join(
            _compute_context_overlap(name_matches.select(*_PAIR_KEY), members),
            _PAIR_KEY,
        )
        .withColumn(
            "circle_overlap",
            expr("round(shared_weight / greatest(least_weight, 1), 9)"),
        )
        .filter(f"circle_overlap >= {least_overlap}D")
        .withColumn("score", expr("name_similarity * circle_overlap"))
    )
    compatible = scored.join(
        _find_schedule_conflicts(scored.select(*_PAIR_KEY), fixtures), _PAIR_KEY, "anti"
    )
    best_pairs = materialize(
        earliest(compatible, ["team_id"], ["-score", "original_seniority"])
    )
    return best_pairs.join(
        _find_outranked_candidates(best_pairs, members), "team_id", "anti"
    ).select(
        "team_id",
        "team_name",
        "original_id",
        "original_name",
        "name_similarity",
        "shared_seasons",
        "shared_opponents",
        "circle_overlap",
        "score",
    )


def _build_team_contexts(roster: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return one row per team and context, with the context's `weight`."""
    seasons = roster.selectExpr(
        "team_id", "true AS is_season", "season_id AS circle_id"
    )
    members = seasons.union(
        fixtures.selectExpr("team_id", "false", "opponent_id")
    ).distinct()
    weights = members.groupBy(*_CONTEXT_KEY).agg(
        *to_columns(weight=f"least({LEAGUE_SIZE} / count(*), 1)")
    )
    return lookup(members, weights, _CONTEXT_KEY)


def _build_team_profiles(
    teams: DataFrame, words: DataFrame, members: DataFrame
) -> DataFrame:
    """Build a `profile` struct for each team with at least one name token and one context."""
    rarities = words.groupBy("word").agg(*to_columns(rarity="1 / count(*)"))
    weighted_words = lookup(words, rarities, "word").groupBy("team_id")
    weighted_words = weighted_words.agg(
        *to_columns(weighed="sort_array(collect_list(struct(place, word, rarity)))")
    )
    context_weights = members.groupBy("team_id").agg(*to_columns(weight="sum(weight)"))
    is_archived = (
        "is_archived" if "is_archived" in teams.columns else "false AS is_archived"
    )
    profile = f"""struct(name, struct({is_archived}, team_id) AS seniority, weighed.word AS words,
        weighed.rarity AS rarities, {tokenise_name("short_name")} AS short_words, upper(trim(tla)) AS tla, weight)"""
    enriched = (
        teams.withColumnRenamed("id", "team_id")
        .join(weighted_words, "team_id")
        .join(context_weights, "team_id")
    )
    return enriched.selectExpr("team_id", f"{profile} AS profile")


def _candidates(
    words: DataFrame, members: DataFrame, least_overlap: float
) -> DataFrame:
    """Generate candidate pairs, in both directions, that have a similar word and could reach `least_overlap`.

    Prefix filtering skips each team's largest contexts as long as their combined weight cannot reach the threshold.
    This stops open competitions and placeholder opponents from generating pairs, without losing a qualifying pair.
    """
    variants = (
        words.select("word")
        .distinct()
        .selectExpr("word", f"explode({spelling_variants('word')}) AS variant")
    )
    join_keys = (
        variants.groupBy("variant")
        .agg(*to_columns(needed="count(*) > 1 OR max(word = variant)"))
        .filter("needed")
    )
    signatures = materialize(
        lookup(words, lookup(variants, join_keys, "variant", "semi"), "word").drop(
            "place", "word"
        )
    )

    # Pre-aggregate so that each window partition has only one row per distinct context weight.
    by_weight = members.groupBy("team_id", "weight").agg(
        *to_columns(mass="sum(weight)")
    )
    probe_weights = by_weight.selectExpr(
        "team_id",
        "weight",
        "sum(mass) OVER (PARTITION BY team_id ORDER BY weight) AS up_to_here",
        "sum(mass) OVER (PARTITION BY team_id) AS total",
    ).filter(f"up_to_here / greatest(total, 1) >= {least_overlap - 1e-6}D")
    probe_weights = probe_weights.selectExpr("team_id", "weight", "true AS searches")
    flagged = materialize(
        lookup(members, probe_weights, ["team_id", "weight"], "left").drop("weight")
    )
    probed_members = lookup(
        flagged,
        flagged.filter("searches").select(*_CONTEXT_KEY).distinct(),
        _CONTEXT_KEY,
        "semi",
    )

    # Avoid renaming columns before the self-join so that both sides reuse the same shuffle.
    index = lookup(probed_members, signatures, "team_id")
    pairs = (
        index.alias("own")
        .join(index.alias("other").hint("merge"), ["variant", *_CONTEXT_KEY])
        .filter("own.team_id < other.team_id AND (own.searches OR other.searches)")
        .selectExpr("own.team_id", "other.team_id AS found")
    )
    return pairs.selectExpr(
        "stack(2, team_id, found, found, team_id) AS (team_id, original_id)"
    ).distinct()


def _compare_names(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep the direction of each pair in which `original_id` takes precedence, and add names and `name_similarity`."""
    joined = lookup(
        pairs.filter("original_id < team_id"),
        profiles.toDF("team_id", "higher"),
        "team_id",
    )
    joined = lookup(joined, profiles.toDF("original_id", "lower"), "original_id")
    directions = (
        "struct(higher AS own, lower AS other), struct(lower AS own, higher AS other)"
    )
    joined = joined.selectExpr(
        f"inline(array(IF(lower.seniority < higher.seniority, {directions})))"
    )
    array_sum = "aggregate({}, 0D, (total, amount) -> total + amount)".format
    for side, other_words in (("own", "other.words"), ("other", "own.words")):
        has_fuzzy_match = (
            f"exists({other_words}, facing -> {is_fuzzy_match('word', 'facing')})"
        )
        is_matched = f"{has_fuzzy_match} OR {is_abbreviated(f'{side}.words', 'place', other_words)}"
        unmatched_weights = f"transform({side}.words, (word, place) -> IF({is_matched}, 0, {side}.rarities[place]))"
        has_typo = f"exists(array_except({side}.words, {other_words}), word -> {has_fuzzy_match})"
        joined = joined.selectExpr(
            "*",
            f"{array_sum(unmatched_weights)} AS {side}_lost",
            f"{has_typo} AS {side}_mistyped",
        )

    short_names_match = f"exists(own.short_words, word -> exists(other.short_words, facing -> {is_fuzzy_match('word', 'facing')}))"
    labels_differ = f"""size(own.short_words) > 0 AND size(other.short_words) > 0 AND NOT {short_names_match}
        AND (own.tla = other.tla) IS NOT TRUE"""
    similarity = f"""(1 - (own_lost + other_lost) / {array_sum("own.rarities || other.rarities")})
        * IF(own_mistyped OR other_mistyped, {TYPO_FACTOR}D, 1)
        * IF(own_lost > 0 AND other_lost > 0, {OWN_WORDS_FACTOR}D, 1)
        * IF({labels_differ}, {OTHER_LABELS_FACTOR}D, 1)
        * IF({extract_squad_markers("own.words")} = {extract_squad_markers("other.words")}, 1, 0)"""
    return joined.selectExpr(
        "own.seniority.team_id AS team_id",
        "other.seniority.team_id AS original_id",
        "own.name AS team_name",
        "other.name AS original_name",
        "other.seniority AS original_seniority",
        "least(own.weight, other.weight) AS least_weight",
        f"round({similarity}, 9) AS name_similarity",
    )


def _filter_to_paired_teams(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the rows whose `team_id` appears on either side of a pair."""
    teams = pairs.selectExpr(
        "explode(array(team_id, original_id)) AS team_id"
    ).distinct()
    return lookup(rows, materialise_filter_keys(teams), "team_id", "semi")


def _compute_context_overlap(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared seasons and opponents, and sum their weights."""
    members = materialize(_filter_to_paired_teams(members, pairs))
    contexts = lookup(members, pairs, "team_id")
    shared = lookup(
        contexts,
        members.withColumnRenamed("team_id", "original_id"),
        ["original_id", *_CONTEXT_KEY],
        "semi",
    )
    count_aggs = {
        "shared_seasons": "count_if(is_season)",
        "shared_opponents": "count_if(NOT is_season)",
    }
    return shared.groupBy(*_PAIR_KEY).agg(
        *to_columns(**count_aggs, shared_weight="sum(weight)")
    )


def _find_schedule_conflicts(pairs: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the pairs with too many days on which both teams play, ignoring duplicate entries of the same fixture."""
    played = _filter_to_paired_teams(
        fixtures.selectExpr(
            "team_id", "opponent_id", f"{to_utc_date('utc_date')} AS day"
        ),
        pairs,
    )
    days = materialize(
        played.groupBy("team_id", "day").agg(*to_columns(opponent="min(opponent_id)"))
    )
    original_days = days.toDF("original_id", "day", "theirs")
    conflicts = lookup(
        lookup(days, pairs, "team_id"),
        original_days,
        ["original_id", "day"],
        "semi",
        "opponent <> theirs",
    )
    return (
        conflicts.groupBy(*_PAIR_KEY)
        .count()
        .filter(f"count > {MAX_SCHEDULE_CONFLICTS}")
    )


def _find_outranked_candidates(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return the candidates that have played a higher-ranked candidate for the same original."""
    ranked = candidates.selectExpr(
        *_PAIR_KEY, "struct(-score AS lack, team_id) AS standing"
    )
    opponents = lookup(members.filter("NOT is_season"), ranked, "team_id")
    other_candidates = ranked.toDF("circle_id", "original_id", "rival_standing")
    return lookup(
        opponents,
        other_candidates,
        ["circle_id", "original_id"],
        "semi",
        "rival_standing < standing",
    )


def duplicate_team_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates among stored and archived team records, with the supporting metrics."""
    return find_probable_duplicates(
        union_with_archive(
            read_stored_tables(spark, data_dir), read_archive(spark, data_dir)
        )
    )
