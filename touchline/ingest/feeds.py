"""Validate the five flat feeds against the table constraints and report the violating rows.

Rows in a feed that share a `feed_id` are duplicates and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.sql import count_if_aggs, to_columns
from touchline.ingest.admission import (
    ALL_STATEMENTS,
    breaches,
    judge_units,
    unit_subjects,
)
from touchline.operators.constraints import (
    SUBJECT_KEY,
    own_id,
    references,
    extract_constraint_facts,
    find_invalid_rows,
    unique_value,
)
from touchline.operators.joins import lookup, materialise_filter_keys, union_all
from touchline.schema import TABLES, LOAD_UNIT_KEY, League
from touchline.sources.tables import read_feeds, read_stored_tables

# Composite key that identifies a row across all five feeds, once `with_feed_names` is applied.
FEED_ROW_KEY = ("feed_name", "feed_id")


def with_feed_names(feeds: League) -> League:
    return League(
        lambda table: feeds[table].selectExpr(f"'{table.feed}' AS feed_name", "*")
    )


def find_row_rule_violations(feeds: League) -> DataFrame:
    """Return one row per feed row and violated not-null, length or check constraint."""
    named_feeds = with_feed_names(feeds)
    return union_all(
        find_invalid_rows(named_feeds[table], table).selectExpr(
            *FEED_ROW_KEY, "explode(broken_rules) AS rule", *LOAD_UNIT_KEY
        )
        for table in TABLES
    ).distinct()


def _filter_violating_rows(facts: DataFrame, stored: League) -> DataFrame:
    """Return the constraint facts whose subject key has a violation in their load unit.

    The small set of violating keys is computed first from distinct values, so the feeds only need a semi join.
    """
    return lookup(
        facts,
        materialise_filter_keys(breaches(unit_subjects(facts), stored)),
        [*LOAD_UNIT_KEY, *SUBJECT_KEY],
        "semi",
    )


def find_foreign_key_violations(feeds: League, stored: League) -> DataFrame:
    """Return one row per feed row and foreign key whose parent is neither stored nor in the same load unit."""
    orphans = _filter_violating_rows(
        extract_constraint_facts(
            with_feed_names(feeds), (own_id, references), *FEED_ROW_KEY, *LOAD_UNIT_KEY
        ),
        stored,
    )
    return orphans.selectExpr(
        *FEED_ROW_KEY, "column_name", "subject_id AS missing_id", *LOAD_UNIT_KEY
    ).distinct()


def find_unique_violations(feeds: League, stored: League) -> DataFrame:
    """Pair each competition or season row with every other id, stored or in its load unit, sharing its unique key."""
    incoming_keys = extract_constraint_facts(
        with_feed_names(feeds), [unique_value], *FEED_ROW_KEY, *LOAD_UNIT_KEY
    ).distinct()
    stored_keys = extract_constraint_facts(stored, [unique_value]).selectExpr(
        *SUBJECT_KEY, "holder AS other_id", "true AS is_stored"
    )
    unit_keys = incoming_keys.selectExpr(
        *LOAD_UNIT_KEY, *SUBJECT_KEY, "holder AS other_id", "false AS is_stored"
    ).distinct()
    return (
        union_all(
            [
                lookup(incoming_keys, stored_keys, SUBJECT_KEY),
                lookup(incoming_keys, unit_keys, [*LOAD_UNIT_KEY, *SUBJECT_KEY]),
            ]
        )
        .withColumnRenamed("holder", "id")
        .filter("id <> other_id")
        .groupBy(*FEED_ROW_KEY, "other_id", "id", *LOAD_UNIT_KEY)
        .agg(*to_columns("bool_or(is_stored) AS other_is_stored"))
    )


def count_violations_by_unit(feeds: League, stored: League) -> DataFrame:
    """Count rows with row-level, foreign key or unique violations per load unit. Units with none are admitted."""
    named_feeds = with_feed_names(feeds)
    violations = _filter_violating_rows(
        extract_constraint_facts(
            named_feeds, ALL_STATEMENTS, *FEED_ROW_KEY, *LOAD_UNIT_KEY
        ),
        stored,
    )
    all_rows = (
        named_feeds[table].selectExpr(*FEED_ROW_KEY, *LOAD_UNIT_KEY, "'any' AS topic")
        for table in TABLES
    )
    count_aggs = count_if_aggs(
        row_count="topic = 'any'",
        unclean_rows="topic = 'rules'",
        orphan_rows="topic = 'id'",
        clashing_rows="topic = 'value'",
    )
    return (
        union_all(
            [*all_rows, violations.select(*FEED_ROW_KEY, *LOAD_UNIT_KEY, "topic")]
        )
        .distinct()
        .groupBy(*LOAD_UNIT_KEY)
        .agg(*count_aggs)
        .selectExpr("*", "unclean_rows + orphan_rows + clashing_rows = 0 AS admitted")
    )


def validate_feed_units(feeds: League, stored: League) -> DataFrame:
    """Validate every load unit that has a row in any feed, using `judge_units`."""
    units = union_all(
        feeds[table].select(*LOAD_UNIT_KEY) for table in TABLES
    ).distinct()
    return judge_units(
        feeds, stored, units.selectExpr("*", "CAST(array() AS ARRAY<STRING>) AS faults")
    )


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every not-null, length or check constraint that an incoming row violates."""
    return find_row_rule_violations(read_feeds(spark, data_dir))


def reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that reference a missing competition, season or team."""
    return find_foreign_key_violations(
        read_feeds(spark, data_dir), read_stored_tables(spark, data_dir)
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming competitions and seasons whose unique code or dates belong to another id."""
    return find_unique_violations(
        read_feeds(spark, data_dir), read_stored_tables(spark, data_dir)
    )


def admit_feed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which load units pass validation, with counts of violating rows by constraint type."""
    return count_violations_by_unit(
        read_feeds(spark, data_dir), read_stored_tables(spark, data_dir)
    )
