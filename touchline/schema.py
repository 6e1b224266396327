"""Schemas, keys and constraints for the five league tables."""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Match statuses accepted at ingestion.
KNOWN_STATUSES = (
    "SCHEDULED",
    "TIMED",
    "IN_PLAY",
    "PAUSED",
    "EXTRA_TIME",
    "PENALTY_SHOOTOUT",
    "FINISHED",
    "SUSPENDED",
    "POSTPONED",
    "CANCELLED",
    "AWARDED",
)

# Valid values for a match's winner column.
WINNERS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")

# Competition codes of the five leagues tracked by default.
MAIN_LEAGUES = ("PD", "PL", "BL1", "SA", "FL1")

# A load unit is all data fetched for one competition in one run. It is stored atomically.
LOAD_UNIT_KEY = ("load_seq", "competition_code")

FEED_HEADER_DDL = "feed_id bigint, load_seq bigint, competition_code string, fetched_at timestamp, landed_at timestamp"

RESPONSE_DDL = (
    "response_id bigint, load_seq bigint, competition_code string, kind string, match_id bigint, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and constraints of one league table.

    Attributes:
        name: The table's name in a warehouse or database.
        feed: The name of the feed that supplies its incoming rows.
        columns: Column names with their Spark SQL types, in order.
        key: Primary key columns.
        required: Non-nullable columns.
        limits: Maximum lengths of string columns, in characters.
        checks: Named SQL CHECK constraints. A row violates one only if it evaluates to false.
        references: Foreign key columns, mapped to the parent table whose `id` they reference.
        unique: Unique key columns, whose combined value may belong to only one `id`.
    """

    name: str
    feed: str
    columns: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    references: dict[str, Table] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def feed_ddl(self) -> str:
        return f"{FEED_HEADER_DDL}, {self.ddl}"

    @property
    def stored_name(self) -> str:
        """The table's name in a data directory."""
        return f"stored_{self.name}"

    @property
    def archive_name(self) -> str:
        """The name of the table's archive of earlier seasons in a data directory."""
        return f"archive_{self.name}"


COMPETITIONS = Table(
    name="competitions",
    feed="competition_feed",
    columns={"id": "bigint", "code": "string", "name": "string"},
    key=("id",),
    required=("id", "code", "name"),
    limits={"code": 10, "name": 100},
    unique=("code",),
)

SEASONS = Table(
    name="seasons",
    feed="season_feed",
    columns={
        "id": "bigint",
        "competition_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "current_matchday": "int",
    },
    key=("id",),
    required=("id", "competition_id", "start_date", "end_date"),
    checks={
        "valid_season_dates": "end_date >= start_date",
        "valid_current_matchday": "current_matchday > 0",
    },
    references={"competition_id": COMPETITIONS},
    unique=("competition_id", "start_date", "end_date"),
)

TEAMS = Table(
    name="teams",
    feed="team_feed",
    columns={
        "id": "bigint",
        "name": "string",
        "short_name": "string",
        "tla": "string",
        "crest_url": "string",
    },
    key=("id",),
    required=("id", "name"),
    limits={"name": 150, "short_name": 100, "tla": 10},
)

SEASON_TEAMS = Table(
    name="season_teams",
    feed="roster_feed",
    columns={"season_id": "bigint", "team_id": "bigint"},
    key=("season_id", "team_id"),
    required=("season_id", "team_id"),
    references={"season_id": SEASONS, "team_id": TEAMS},
)

MATCHES = Table(
    name="matches",
    feed="match_feed",
    columns={
        "id": "bigint",
        "season_id": "bigint",
        "utc_date": "timestamp",
        "matchday": "int",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "status": "string",
        "home_goals": "int",
        "away_goals": "int",
        "winner": "string",
    },
    key=("id",),
    required=("id", "season_id", "utc_date", "home_team_id", "away_team_id", "status"),
    limits={"status": 30, "winner": 20},
    checks={
        "different_teams": "home_team_id <> away_team_id",
        "valid_matchday": "matchday > 0",
        "valid_home_goals": "home_goals >= 0",
        "valid_away_goals": "away_goals >= 0",
        "valid_winner": f"winner IN {WINNERS}",
    },
    references={"season_id": SEASONS, "home_team_id": TEAMS, "away_team_id": TEAMS},
)

TABLES = (COMPETITIONS, SEASONS, TEAMS, SEASON_TEAMS, MATCHES)

# Archived tables in dependency order, parents first.
ARCHIVED_TABLES = (SEASONS, TEAMS, SEASON_TEAMS, MATCHES)


class League:
    """One DataFrame for each of the five tables, loaded lazily on first access.

    Represents either stored tables from any source or a batch of incoming rows.
    """

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open = functools.cache(load_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    def replacing(self, **overrides: DataFrame) -> League:
        """Return a new League with the named tables replaced by the given DataFrames."""
        return League(
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table]
            )
        )

    @property
    def competitions(self) -> DataFrame:
        return self[COMPETITIONS]

    @property
    def seasons(self) -> DataFrame:
        return self[SEASONS]

    @property
    def teams(self) -> DataFrame:
        return self[TEAMS]

    @property
    def season_teams(self) -> DataFrame:
        return self[SEASON_TEAMS]

    @property
    def roster(self) -> DataFrame:
        """Deduplicated `season_teams`. Files do not enforce primary keys, and a duplicate would list a team twice."""
        return self[SEASON_TEAMS].distinct()

    @property
    def matches(self) -> DataFrame:
        return self[MATCHES]
