"""DuckDB reference implementations of this package's queries, used in parity tests and not tuned for scale."""

KNOWN_STATUS_LIST = """('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'EXTRA_TIME', 'PENALTY_SHOOTOUT', 'FINISHED',
    'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED')"""

MATCH_COLUMNS = "id, season_id, utc_date, matchday, home_team_id, away_team_id, status, home_goals, away_goals, winner"


def _violated_rules_sql(
    required_columns: str, max_lengths: dict[str, int], checks: dict[str, str]
) -> str:
    violations = [
        *(
            f"if({column} IS NULL, 'not_null:{column}', NULL)"
            for column in required_columns.split()
        ),
        *(
            f"if(length(rtrim({column}, ' ')) > {limit}, 'length:{column}', NULL)"
            for column, limit in max_lengths.items()
        ),
        *(f"if({condition}, '{name}', NULL)" for name, condition in checks.items()),
    ]
    return f"[rule FOR rule IN [{', '.join(violations)}] IF rule IS NOT NULL]"


# Per feed, a SQL expression listing the row-level rules that a row violates.
VIOLATED_RULES_BY_FEED = {
    "competition_feed": _violated_rules_sql(
        "id code name", {"code": 10, "name": 100}, {}
    ),
    "season_feed": _violated_rules_sql(
        "id competition_id start_date end_date",
        {},
        {
            "valid_season_dates": "end_date < start_date",
            "valid_current_matchday": "current_matchday <= 0",
        },
    ),
    "team_feed": _violated_rules_sql(
        "id name", {"name": 150, "short_name": 100, "tla": 10}, {}
    ),
    "roster_feed": _violated_rules_sql("season_id team_id", {}, {}),
    "match_feed": _violated_rules_sql(
        "id season_id utc_date home_team_id away_team_id status",
        {"status": 30, "winner": 20},
        {
            "different_teams": "home_team_id = away_team_id",
            "valid_matchday": "matchday <= 0",
            "valid_home_goals": "home_goals < 0",
            "valid_away_goals": "away_goals < 0",
            "valid_winner": "winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')",
        },
    ),
}


def valid_rows_sql(feed: str) -> str:
    """Build a subquery selecting the distinct rows of a feed that pass all row-level rules."""
    return (
        f"(SELECT DISTINCT * FROM {feed} WHERE len({VIOLATED_RULES_BY_FEED[feed]}) = 0)"
    )


ROW_RULE_VIOLATIONS = " UNION ".join(
    f"SELECT '{feed}' AS feed_name, feed_id, unnest({rules}) AS rule, load_seq, competition_code FROM {feed}"
    for feed, rules in VIOLATED_RULES_BY_FEED.items()
)

REFERENCE_VIOLATIONS = " UNION ".join(
    f"""SELECT '{feed}' AS feed_name, feed_id, '{column}' AS column_name, {column} AS missing_id, load_seq,
        competition_code
    FROM {feed} f
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM stored_{parent}s) AND NOT EXISTS (
        FROM {parent}_feed p
        WHERE p.id = f.{column} AND p.load_seq = f.load_seq AND p.competition_code = f.competition_code)"""
    for feed, column, parent in (
        ("season_feed", "competition_id", "competition"),
        ("roster_feed", "season_id", "season"),
        ("roster_feed", "team_id", "team"),
        ("match_feed", "season_id", "season"),
        ("match_feed", "home_team_id", "team"),
        ("match_feed", "away_team_id", "team"),
    )
)

UNIQUE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{entity}_feed' AS feed_name, f.feed_id, o.id AS other_id, f.id, f.load_seq, f.competition_code,
        bool_or(o.load_seq IS NULL) AS other_is_stored
    FROM {entity}_feed f JOIN (FROM {entity}_feed UNION ALL BY NAME FROM stored_{entity}s) o USING ({unique_key})
    WHERE o.id <> f.id AND (o.load_seq IS NULL OR o.load_seq = f.load_seq AND o.competition_code = f.competition_code)
    GROUP BY ALL"""
    for entity, unique_key in (
        ("competition", "code"),
        ("season", "competition_id, start_date, end_date"),
    )
)

_FEED_ROWS = " UNION ".join(
    f"SELECT '{feed}' AS feed_name, feed_id, load_seq, competition_code FROM {feed}"
    for feed in VIOLATED_RULES_BY_FEED
)


def _count_violating_rows_sql(violations_sql: str) -> str:
    return f"count(*) FILTER (feed_name || feed_id IN (SELECT feed_name || feed_id FROM ({violations_sql})))"


ADMIT_FEED_UNITS = f"""
SELECT *, unclean_rows + orphan_rows + clashing_rows = 0 AS admitted FROM (
    SELECT load_seq, competition_code, count(*) AS row_count, {_count_violating_rows_sql(ROW_RULE_VIOLATIONS)} AS unclean_rows,
        {_count_violating_rows_sql(REFERENCE_VIOLATIONS)} AS orphan_rows, {_count_violating_rows_sql(UNIQUE_VIOLATIONS)} AS clashing_rows
    FROM ({_FEED_ROWS}) GROUP BY 1, 2)
"""

RESULT_CORRECTIONS = f"""
WITH states AS (
    SELECT *, lag(status) OVER w AS old_status, lag(home_goals) OVER w AS old_home_goals,
        lag(away_goals) OVER w AS old_away_goals, lag(winner) OVER w AS old_winner
    FROM (
        SELECT DISTINCT * FROM match_feed WHERE id IS NOT NULL AND status IN {KNOWN_STATUS_LIST}
        UNION ALL BY NAME FROM stored_matches)
    WINDOW w AS (PARTITION BY id ORDER BY feed_id NULLS FIRST))
SELECT feed_id, id AS match_id, landed_at,
    CASE WHEN status <> 'FINISHED' THEN 'withdrawn' WHEN winner IS DISTINCT FROM old_winner THEN 'outcome'
        WHEN home_goals IS DISTINCT FROM old_home_goals OR away_goals IS DISTINCT FROM old_away_goals THEN 'score'
    END AS change,
    status AS new_status, old_home_goals, old_away_goals, old_winner,
    home_goals AS new_home_goals, away_goals AS new_away_goals, winner AS new_winner
FROM states WHERE old_status = 'FINISHED' AND change IS NOT NULL
"""

STALE_OVERWRITES = f"""
WITH feed AS (SELECT *, struct_pack({MATCH_COLUMNS}) AS content FROM match_feed WHERE id IS NOT NULL)
SELECT id AS match_id, a.feed_id AS applied_feed_id, a.status AS applied_status, n.feed_id AS newest_feed_id,
    n.status AS newest_status, (epoch_us(n.fetched_at) - epoch_us(a.fetched_at)) // 1000000 AS seconds_behind
FROM (SELECT DISTINCT ON (id) * FROM feed ORDER BY feed_id DESC) a
JOIN (SELECT DISTINCT ON (id) * FROM feed ORDER BY fetched_at DESC, feed_id DESC) n USING (id)
WHERE a.content IS DISTINCT FROM n.content
"""

_UNIT_MATCHES_CLAUSE = "FROM match_feed f WHERE f.load_seq = u.load_seq AND f.competition_code = u.competition_code"

VANISHED_MATCHES = f"""
SELECT m.id AS match_id, m.season_id, m.status, u.load_seq,
    (SELECT max(load_seq) FROM match_feed f WHERE f.id = m.id) AS last_listed_seq
FROM stored_matches m
JOIN (SELECT DISTINCT ON (id) * FROM season_feed ORDER BY load_seq DESC, feed_id DESC) u ON u.id = m.season_id
WHERE NOT EXISTS ({_UNIT_MATCHES_CLAUSE} AND f.id = m.id) AND EXISTS ({_UNIT_MATCHES_CLAUSE} AND f.utc_date <= m.utc_date)
"""

_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
        response_id = max(response_id) OVER (PARTITION BY load_seq, competition_code, kind,
            if(kind = 'match', match_id, NULL), if(kind = 'match', attempt, NULL)) AS is_answer
    FROM (SELECT DISTINCT ON (response_id) * FROM responses))"""

REQUEST_RETRIES = f"""
SELECT load_seq, kind, count(*) FILTER (is_answer) AS requests,
    count(DISTINCT (competition_code, if(kind = 'match', match_id, 0), if(kind = 'match', attempt, 0)))
        FILTER (NOT is_answer) AS repeated_requests,
    count(*) FILTER (is_answer AND http_status IS DISTINCT FROM 200) AS failed_requests, count(*) AS tries,
    count(*) FILTER (http_status = 429) AS rate_limited_tries,
    count(*) FILTER (http_status >= 500) AS server_error_tries,
    count(*) FILTER (http_status IS NULL) AS unconnected_tries
FROM {_DOCUMENTS} GROUP BY ALL
"""

_HAS_LIST = (
    "kind IN ('teams', 'matches') AND json_type(document, '$.' || kind) = 'ARRAY'"
)

CHECK_RESPONSES = f"""
SELECT response_id, load_seq, competition_code, kind,
    CASE WHEN http_status IS NULL THEN 'no_connection' WHEN http_status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'invalid_json' WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN kind NOT IN ('teams', 'matches') OR {_HAS_LIST} THEN 'ok' ELSE 'no_list' END AS verdict,
    if(verdict = 'ok' AND {_HAS_LIST}, json_array_length(document, '$.' || kind), NULL)::BIGINT AS item_count, is_answer
FROM {_DOCUMENTS}
"""


def _records_sql(kind: str, predicate: str = "is_answer") -> str:
    """Build a subquery selecting the records from parseable responses of the given kind."""
    parseable_responses = f"""{_DOCUMENTS}
        WHERE {predicate} AND kind = '{kind}' AND http_status = 200 AND json_type(document) = 'OBJECT'"""
    metadata_columns = "* EXCLUDE (body, document)"
    if kind in ("competition", "match"):
        return f"(SELECT {metadata_columns}, 0 AS list_position, document AS record FROM {parseable_responses})"
    items = f"json_extract(document, '$.{kind}[*]')"
    return f"""(SELECT {metadata_columns}, generate_subscripts({items}, 1)::INT AS list_position, unnest({items}) AS record
        FROM {parseable_responses} AND {_HAS_LIST})"""


def _typed_field_sql(path: str, sql_type: str) -> str:
    text = f"(record ->> '$.{path}')"
    json_type = f"json_type(record, '$.{path}')"
    if sql_type in ("INT", "BIGINT"):
        return f"if({json_type} IN ('BIGINT', 'UBIGINT'), try_cast({text} AS {sql_type}), NULL)"
    if sql_type == "DATE":
        return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"
    if sql_type == "TIMESTAMPTZ":
        naive_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
        return rf"""try_cast(CASE WHEN regexp_full_match({text}, '{naive_pattern}') THEN {text} || 'Z'
            WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {text} END AS TIMESTAMPTZ)"""
    return f"if({json_type} = 'VARCHAR', {text}, NULL)"


# Field specs per response kind, as "column path type". A trailing question mark marks a JSON path as optional.
_MATCH_FIELDS = """status status VARCHAR, id id BIGINT, season_id season.id BIGINT, utc_date utcDate TIMESTAMPTZ,
    home_team_id homeTeam.id BIGINT, away_team_id awayTeam.id BIGINT, matchday matchday? INT,
    home_goals score.fullTime.home? INT, away_goals score.fullTime.away? INT, winner score.winner? VARCHAR"""
_FIELDS = {
    "competition": """id id BIGINT, code code VARCHAR, name name VARCHAR, season_id currentSeason.id BIGINT,
        start_date currentSeason.startDate DATE, end_date currentSeason.endDate DATE,
        current_matchday currentSeason.currentMatchday? INT""",
    "teams": """id id BIGINT, name name VARCHAR, short_name shortName? VARCHAR, tla tla? VARCHAR,
        crest_url crest? VARCHAR""",
    "matches": _MATCH_FIELDS,
    "match": _MATCH_FIELDS,
}


def _fields(kind: str) -> list[list[str]]:
    return [field.split() for field in _FIELDS[kind].split(",")]


def flattened_records_sql(kind: str, predicate: str = "is_answer") -> str:
    """Build a subquery flattening one kind's records into typed columns, with `well_formed` and `doubtful` flags."""
    columns = ", ".join(
        f"{_typed_field_sql(path.rstrip('?'), sql_type)} AS {name}"
        for name, path, sql_type in _fields(kind)
    )
    conditions = [
        (
            f"({name} IS NOT NULL OR (record ->> '$.{path[:-1]}') IS NULL)"
            if "?" in path
            else f"{name} IS NOT NULL"
        )
        for name, path, _ in _fields(kind)
    ]
    has_unknown_status = "false"
    if kind.startswith("match"):
        for parent in ("score", "score.fullTime"):
            conditions.append(
                f"coalesce(json_type(record, '$.{parent}'), 'NULL') IN ('NULL', 'OBJECT')"
            )
        has_unknown_status = f"""id IS NOT NULL AND coalesce(status, '') NOT IN {KNOWN_STATUS_LIST}
            AND coalesce(json_type(record, '$.status'), 'ARRAY') NOT IN ('ARRAY', 'OBJECT')"""
    return f"""(SELECT *, {" AND ".join(conditions)} AS well_formed, {has_unknown_status} AS doubtful
        FROM (SELECT *, {columns} FROM {_records_sql(kind, predicate)}))"""


EXTRACT_COMPETITION_SEASONS = f"""
SELECT load_seq, competition_code, id AS competition_id, code, name, season_id, start_date, end_date, current_matchday,
    well_formed
FROM {flattened_records_sql("competition")}
"""

EXTRACT_TEAMS = f"""
SELECT load_seq, competition_code, t.list_position, season_id, t.id AS team_id, t.name, short_name, tla, crest_url
FROM {flattened_records_sql("teams")} t LEFT JOIN {flattened_records_sql("competition")} USING (load_seq, competition_code)
"""

EXTRACT_MATCHES = f"""
SELECT load_seq, competition_code, list_position, {MATCH_COLUMNS},
    coalesce(status IN {KNOWN_STATUS_LIST}, false) AS known_status
FROM {flattened_records_sql("matches")}
"""


def _first_missing_key_sql(kind: str) -> str:
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{path}'"
        for name, path, _ in _fields(kind)
        if "?" not in path
    )
    return f"""SELECT response_id, list_position, load_seq, competition_code, kind, record, CASE {when_clauses} END AS path
        FROM {flattened_records_sql(kind)} WHERE NOT doubtful"""


MISSING_REQUIRED_KEYS = f"""
SELECT * EXCLUDE (record),
    CASE WHEN 'NULL' IN (json_type(record, '$.' || path), json_type(record, '$.' || split_part(path, '.', 1)))
        THEN 'null_value' WHEN json_exists(record, '$.' || path) THEN 'ill_typed' ELSE 'absent' END AS problem
FROM ({" UNION ALL ".join(map(_first_missing_key_sql, _FIELDS))}) WHERE path IS NOT NULL
"""

_MATCH_JOIN_CONDITION = "{0}.load_seq = l.load_seq AND {0}.competition_code = l.competition_code AND {0}.match_id = l.id"

_REPAIR_CTES = f"""
listed AS MATERIALIZED {flattened_records_sql("matches")},
refreshes AS MATERIALIZED {flattened_records_sql("match")},
repairs AS MATERIALIZED (
    SELECT l.load_seq, l.competition_code, l.list_position, l.id AS match_id, l.status AS bad_status, attempts,
        CASE WHEN r.doubtful THEN 'skipped' WHEN r.well_formed THEN 'repaired' ELSE 'failed' END AS outcome,
        if(outcome = 'repaired', r.response_id, NULL) AS refresh_id
    FROM (
        SELECT l.*, if(f.doubtful, 2, 1) AS attempts
        FROM listed l LEFT JOIN refreshes f ON {_MATCH_JOIN_CONDITION.format("f")} AND f.attempt = 1 WHERE l.doubtful) l
    LEFT JOIN refreshes r ON {_MATCH_JOIN_CONDITION.format("r")} AND r.attempt = attempts)"""

REPAIR_MATCHES = f"""
WITH {_REPAIR_CTES}
SELECT p.* EXCLUDE (refresh_id), status, utc_date, home_goals, away_goals, winner
FROM repairs p LEFT JOIN refreshes ON response_id = refresh_id
"""

# The response CTEs are named after the feed tables so the feed validation queries can be reused.
LOAD_SUMMARY = f"""
WITH {_REPAIR_CTES},
competition_feed AS MATERIALIZED (SELECT *, response_id AS feed_id FROM {flattened_records_sql("competition")}),
season_feed AS (SELECT * REPLACE (season_id AS id), id AS competition_id FROM competition_feed),
team_feed AS MATERIALIZED (SELECT *, response_id AS feed_id FROM {flattened_records_sql("teams")}),
roster_feed AS (
    SELECT t.feed_id, load_seq, competition_code, season_id, t.id AS team_id
    FROM team_feed t JOIN competition_feed USING (load_seq, competition_code)),
match_feed AS MATERIALIZED (
    SELECT *, response_id AS feed_id FROM listed WHERE NOT doubtful
    UNION ALL SELECT r.*, response_id FROM refreshes r JOIN repairs ON response_id = refresh_id),
faults AS (
    SELECT load_seq, competition_code FROM ({ROW_RULE_VIOLATIONS})
    UNION SELECT load_seq, competition_code FROM ({REFERENCE_VIOLATIONS})
    UNION SELECT load_seq, competition_code FROM ({UNIQUE_VIOLATIONS})
    UNION SELECT load_seq, competition_code FROM competition_feed WHERE NOT well_formed
    UNION SELECT load_seq, competition_code FROM team_feed WHERE NOT well_formed
    UNION SELECT load_seq, competition_code FROM match_feed WHERE NOT well_formed
    UNION SELECT load_seq, competition_code FROM repairs WHERE outcome = 'failed'),
facts AS (
    SELECT load_seq, competition_code,
        if(is_answer AND verdict = 'ok' AND kind IN ('competition', 'teams', 'matches'), 'document', '') AS what
    FROM ({CHECK_RESPONSES})
    UNION ALL BY NAME SELECT *, 'fault' AS what FROM faults
    UNION ALL BY NAME SELECT load_seq, competition_code, 'team' AS what FROM team_feed
    UNION ALL BY NAME SELECT load_seq, competition_code, 'match' AS what FROM match_feed
    UNION ALL BY NAME SELECT load_seq, competition_code, outcome AS what, list_position, match_id FROM repairs),
units AS (
    SELECT load_seq, competition_code, count(*) FILTER (what = 'team') AS teams,
        count(*) FILTER (what = 'match') AS kept, count(*) FILTER (what = 'repaired') AS repaired,
        count(*) FILTER (what = 'skipped') AS skipped,
        coalesce(string_agg(match_id, ', ' ORDER BY list_position) FILTER (what = 'skipped'), '') AS ids,
        count(*) FILTER (what = 'document') = 3 AND NOT bool_or(what = 'fault') AND (kept > 0 OR skipped = 0) AS sound
    FROM facts GROUP BY 1, 2)
SELECT load_seq, competition_code, sound, if(sound, teams, NULL) AS team_count, if(sound, kept, NULL) AS valid_matches,
    if(sound, repaired, NULL) AS repaired_matches, if(sound, skipped, NULL) AS skipped_matches,
    if(sound, ids, NULL) AS skipped_ids
FROM units
"""

RUN_OUTCOMES = f"""
SELECT *, max(load_seq) FILTER (succeeded) OVER (ORDER BY load_seq) AS published_seq FROM (
    SELECT load_seq, count(*) AS unit_count, count(*) FILTER (NOT sound) AS failed_units,
        coalesce(string_agg(competition_code, ', ' ORDER BY competition_code) FILTER (NOT sound), '') AS failed_codes,
        bool_and(sound) AS succeeded
    FROM ({LOAD_SUMMARY}) GROUP BY load_seq)
"""
