"""This package's queries in plain DuckDB SQL, without regard to scale. The tests compare the two."""

_SEASON_LABEL = (
    "strftime(s.start_date, '%Y') || '/' || right(strftime(s.end_date, '%Y'), 2)"
)

ROSTER = "(SELECT DISTINCT * FROM stored_season_teams)"

FINISHED_MATCHES = "(SELECT * FROM stored_matches WHERE status = 'FINISHED')"

DECIDED_MATCHES = f"""(
    SELECT * FROM {FINISHED_MATCHES}
    WHERE home_team_id <> away_team_id AND winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW'))"""

COUNTED_MATCHES = f"""(
    SELECT * FROM {FINISHED_MATCHES}
    WHERE home_team_id IN (SELECT id FROM stored_teams) AND away_team_id IN (SELECT id FROM stored_teams))"""

CURRENT_SEASONS = """(
    SELECT id AS season_id, competition_id FROM stored_seasons
    QUALIFY row_number() OVER (PARTITION BY competition_id ORDER BY start_date DESC, id DESC) = 1)"""


def match_sides_sql(matches: str) -> str:
    """A subquery with a home row and an away row for each match."""
    halves = (
        f"""SELECT id AS match_id, season_id, utc_date, matchday, status, '{own.upper()}' AS venue,
            {own}_team_id AS team_id, {other}_team_id AS opponent_id, {own}_goals AS scored, {other}_goals AS conceded,
            {own}_goals::BIGINT - {other}_goals AS margin,
            CASE WHEN winner = '{own.upper()}_TEAM' THEN 1 ELSE 0 END AS win,
            CASE WHEN winner = 'DRAW' THEN 1 ELSE 0 END AS draw,
            CASE WHEN winner = '{other.upper()}_TEAM' THEN 1 ELSE 0 END AS loss
        FROM {matches}"""
        for own, other in (("home", "away"), ("away", "home"))
    )
    return f"({' UNION ALL '.join(halves)})"


def total(value: str) -> str:
    """A sum that is 0 without values."""
    return f"coalesce(sum({value}), 0)::BIGINT"


def _ratio_sql(numerator: str, denominator: str) -> str:
    """Rounding to two decimals in whole numbers, because DuckDB divides decimals in floating point."""
    cents = f"sign({numerator}) * ((200 * abs({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))"
    return f"(({cents})::DECIMAL(18, 0) * 0.01)::DECIMAL(12, 2)"


def _rank_sql(report: str, order: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order}) AS place, * FROM ({report}) ORDER BY place"


SELECT_COMPETITIONS = """
SELECT m.id AS match_id, c.id AS competition_id, c.code AS competition_code, m.season_id,
    m.utc_date AS match_datetime_utc, m.* EXCLUDE (id, season_id, utc_date)
FROM stored_matches m JOIN stored_seasons s ON s.id = m.season_id JOIN stored_competitions c ON c.id = s.competition_id
WHERE c.code IN ('PD', 'PL', 'BL1', 'SA', 'FL1')
"""

_SEASON_DETAILS = f"""(
    SELECT c.id AS competition_id, c.code AS competition_code, c.name AS competition_name, s.id AS season_id,
        {_SEASON_LABEL} AS season
    FROM stored_seasons s JOIN stored_competitions c ON c.id = s.competition_id)"""

MATCH_FACTS = f"""
WITH outcomes AS (
    SELECT match_id,
        max(t.name) FILTER (win = 1) AS winner_team,
        max(CASE WHEN win = 1 THEN venue || '_WIN' WHEN draw = 1 THEN 'DRAW' END) AS result,
        max(scored::BIGINT + conceded) AS total_goals,
        max(margin) FILTER (venue = 'HOME') AS goal_difference,
        max(3 * win + draw) FILTER (venue = 'HOME') AS home_points,
        max(3 * win + draw) FILTER (venue = 'AWAY') AS away_points
    FROM {match_sides_sql(FINISHED_MATCHES)} JOIN stored_teams t ON t.id = team_id GROUP BY match_id)
SELECT m.id AS match_id, d.*, matchday, utc_date AS match_datetime_utc, timezone('UTC', utc_date)::DATE AS match_date,
    home_team_id, h.name AS home_team, away_team_id, a.name AS away_team, status, home_goals, away_goals,
    winner AS winner_code, winner_team, result, total_goals, goal_difference,
    if(o.match_id IS NULL, NULL, winner = 'DRAW') AS is_draw, home_points, away_points
FROM stored_matches m JOIN {_SEASON_DETAILS} d ON d.season_id = m.season_id
JOIN stored_teams h ON h.id = home_team_id JOIN stored_teams a ON a.id = away_team_id
LEFT JOIN outcomes o ON o.match_id = m.id
"""

TEAM_MATCH_RESULTS = f"""
SELECT match_id, d.*, matchday, timezone('UTC', utc_date)::DATE AS match_date, team_id, t.name AS team_name,
    opponent_id, o.name AS opponent_name, venue, scored AS goals_for, conceded AS goals_against,
    margin AS goal_difference, ['LOSS', 'DRAW', 'WIN'][1 + draw + 2 * win] AS result,
    3 * win + draw AS points, win, draw, loss
FROM {match_sides_sql(FINISHED_MATCHES)} m JOIN {_SEASON_DETAILS} d ON d.season_id = m.season_id
JOIN stored_teams t ON t.id = team_id JOIN stored_teams o ON o.id = opponent_id
"""


def _venue_split_sql(side: str) -> str:
    here = f"(venue = '{side.upper()}')::INT"
    return f"""{total(here)} AS {side}_played, {total(f"{here} * win")} AS {side}_wins,
        {total(f"{here} * (3 * win + draw)")} AS {side}_points,
        {_ratio_sql(f"{side}_points", f"{side}_played")} AS {side}_points_per_match"""


STANDINGS_ORDER = (
    "points DESC, goal_difference DESC, goals_for DESC, team_name, team_id"
)

TEAM_STANDINGS = f"""
SELECT row_number() OVER (PARTITION BY season_id ORDER BY {STANDINGS_ORDER}) AS position, * FROM (
    SELECT d.*, r.team_id, t.name AS team_name, count(match_id) AS played, {total("win")} AS wins,
        {total("draw")} AS draws, {total("loss")} AS losses, {total("scored")} AS goals_for,
        {total("conceded")} AS goals_against, {total("margin")} AS goal_difference,
        {total("3 * win + draw")} AS points, {_venue_split_sql("home")}, {_venue_split_sql("away")}
    FROM {ROSTER} r JOIN {_SEASON_DETAILS} d ON d.season_id = r.season_id
    JOIN stored_teams t ON t.id = r.team_id
    LEFT JOIN {match_sides_sql(COUNTED_MATCHES)} m ON m.season_id = r.season_id AND m.team_id = r.team_id
    GROUP BY 1, 2, 3, 4, 5, 6, 7)
"""

_CURRENT_STANDINGS = f"({TEAM_STANDINGS}) SEMI JOIN {CURRENT_SEASONS} USING (season_id)"

_GOALS = "home_goals::BIGINT + away_goals"
_AVERAGE_GOALS = _ratio_sql(f"sum({_GOALS})", f"count({_GOALS})")
_DRAW_PERCENTAGE = _ratio_sql("100 * count(*) FILTER (winner = 'DRAW')", "count(*)")

LEAGUE_OVERVIEW = f"""
SELECT competition_id, competition_name, season_id, season, count(*) AS matches_played,
    sum({_GOALS})::BIGINT AS total_goals, {_AVERAGE_GOALS} AS average_goals, {_DRAW_PERCENTAGE} AS draw_percentage
FROM {COUNTED_MATCHES} JOIN {_SEASON_DETAILS} USING (season_id) GROUP BY ALL
"""

STANDINGS_PAGE = f"""
SELECT competition_id, competition_code, season_id, position, team_id, team_name, played, wins, draws, losses,
    goals_for, goals_against, goal_difference, points
FROM {_CURRENT_STANDINGS}
"""

HOME_AWAY_PAGE = f"""
SELECT competition_id, season_id, team_id, team_name, home_points_per_match, away_points_per_match
FROM {_CURRENT_STANDINGS}
"""

GOAL_DIFFERENCE_PAGE = f"""
SELECT competition_id, season_id,
    row_number() OVER (PARTITION BY competition_id ORDER BY goal_difference DESC, team_id) AS place,
    team_id, team_name, goal_difference
FROM {_CURRENT_STANDINGS}
"""

_TEAM_SIDES = (
    f"{match_sides_sql(FINISHED_MATCHES)} JOIN stored_teams t ON t.id = team_id"
)

MOST_WINS = f"""
SELECT team_id, t.name AS team, count(*) AS wins FROM {_TEAM_SIDES} WHERE win = 1
GROUP BY ALL ORDER BY wins DESC, team_id LIMIT 1
"""

_SCORING_RATES = f"""
SELECT team_id, t.name AS team, {_ratio_sql("sum(scored)", "count(*)")} AS goals_per_match
FROM {_TEAM_SIDES} WHERE venue = 'HOME' OR team_id <> opponent_id GROUP BY ALL
"""

TOP_SCORING_TEAMS = (
    _rank_sql(_SCORING_RATES, "goals_per_match DESC NULLS FIRST, team_id") + " LIMIT 10"
)

HOME_WIN_RATE = _rank_sql(
    f"""SELECT team_id, t.name AS team, count(*) AS home_matches, {total("win")} AS home_wins,
        {_ratio_sql("100 * sum(win)", "count(*)")} AS home_win_percentage
    FROM {_TEAM_SIDES} WHERE venue = 'HOME' GROUP BY ALL""",
    "home_win_percentage DESC, team_id",
)


def _aggregate_by_competition_sql(columns: str) -> str:
    return f"""SELECT competition_id, competition_name AS competition, {columns}
        FROM {FINISHED_MATCHES} m JOIN {_SEASON_DETAILS} USING (season_id) GROUP BY ALL"""


AVERAGE_GOALS = _rank_sql(
    _aggregate_by_competition_sql(f"{_AVERAGE_GOALS} AS average_goals"),
    "average_goals DESC NULLS FIRST, competition_id",
)

MATCHDAY_GOALS = _rank_sql(
    _aggregate_by_competition_sql(f"matchday, sum({_GOALS})::BIGINT AS total_goals"),
    "total_goals DESC NULLS FIRST, competition_id, matchday NULLS LAST",
)

DRAW_RATE = _rank_sql(
    _aggregate_by_competition_sql(f"{_DRAW_PERCENTAGE} AS draw_percentage"),
    "draw_percentage DESC, competition_id",
)

HOME_ADVANTAGE = _rank_sql(
    _aggregate_by_competition_sql(
        """sum(m.home_goals)::BIGINT AS home_goals, sum(m.away_goals)::BIGINT AS away_goals,
        (sum(m.home_goals) - sum(m.away_goals))::BIGINT AS difference"""
    ),
    "difference DESC NULLS FIRST, competition_id",
)

_SIDES_WITH_COMPETITION = (
    f"{match_sides_sql(FINISHED_MATCHES)} JOIN stored_seasons s ON s.id = season_id"
)

RESULTS_ROLLUP = f"""
SELECT ['matchday', 'season', 'competition', 'all'][1 + bit_count(grouping(competition_id, season_id, matchday))]
        AS level,
    competition_id, season_id, matchday, count(DISTINCT match_id) AS match_count,
    count(*) FILTER (venue = 'HOME' AND win = 1) AS home_wins, count(*) FILTER (draw = 1) // 2 AS draws,
    count(*) FILTER (venue = 'AWAY' AND win = 1) AS away_wins,
    {total("if(conceded IS NULL, NULL, scored)")} AS total_goals, count(DISTINCT team_id) AS team_count
FROM {_SIDES_WITH_COMPETITION} GROUP BY ROLLUP (competition_id, season_id, matchday) HAVING count(*) > 0
"""

SCORELINE_DISTRIBUTION = f"""
SELECT competition_id, home_goals, away_goals, count(*) AS match_count,
    {_ratio_sql("100 * count(*)", "sum(count(*)) OVER (PARTITION BY competition_id)")} AS percentage,
    rank() OVER (PARTITION BY competition_id ORDER BY count(*) DESC) AS frequency_rank
FROM {FINISHED_MATCHES} JOIN stored_seasons s ON s.id = season_id
WHERE {_GOALS} IS NOT NULL GROUP BY 1, 2, 3
"""

STANDINGS_BY_MATCHDAY = f"""
WITH totals AS (
    SELECT d.season_id, d.matchday, r.team_id, t.name AS team_name, count(match_id) AS played,
        {total("3 * win + draw")} AS points, {total("scored")} AS goals_for, {total("margin")} AS goal_difference
    FROM (SELECT DISTINCT season_id, matchday FROM {COUNTED_MATCHES} WHERE matchday IS NOT NULL) d
    JOIN {ROSTER} r ON r.season_id = d.season_id JOIN stored_teams t ON t.id = r.team_id
    LEFT JOIN {match_sides_sql(COUNTED_MATCHES)} m
        ON m.season_id = d.season_id AND m.team_id = r.team_id AND m.matchday <= d.matchday
    GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY season_id, matchday ORDER BY {STANDINGS_ORDER}) AS place FROM totals)
SELECT season_id, matchday, team_id, place AS position, played, points, goals_for, goal_difference,
    lag(place) OVER (PARTITION BY season_id, team_id ORDER BY matchday) - place AS places_gained
FROM placed
"""

HEAD_TO_HEAD_STANDINGS = f"""
WITH games AS {match_sides_sql(COUNTED_MATCHES)},
teams AS (
    SELECT season_id, team_id, t.name AS team_name, {total("3 * win + draw")} AS points,
        {total("margin")} AS goal_difference, {total("scored")} AS goals_for
    FROM {ROSTER} JOIN stored_teams t ON t.id = team_id LEFT JOIN games USING (season_id, team_id) GROUP BY ALL),
rivals AS (
    SELECT g.*, o.points FROM games g JOIN teams o ON o.season_id = g.season_id AND o.team_id = g.opponent_id
    WHERE g.team_id <> g.opponent_id)
SELECT season_id,
    row_number() OVER (PARTITION BY season_id
        ORDER BY points DESC, direct_points DESC, direct_goal_difference DESC, {STANDINGS_ORDER}) AS position,
    * EXCLUDE (season_id)
FROM (
    SELECT season_id, team_id, team_name, points, {total("3 * win + draw")} AS direct_points,
        {total("margin")} AS direct_goal_difference, goal_difference, goals_for
    FROM teams LEFT JOIN rivals USING (season_id, team_id, points) GROUP BY ALL)
"""

ALL_TIME_TABLE = f"""
SELECT competition_id, team_id,
    row_number() OVER (PARTITION BY competition_id ORDER BY points DESC, goal_difference DESC, team_id) AS position,
    * EXCLUDE (competition_id, team_id), {_ratio_sql("points", "played")} AS points_per_match
FROM (
    SELECT competition_id, team_id, count(DISTINCT season_id) AS season_count, count(*) AS played,
        {total("win")} AS wins, {total("draw")} AS draws, {total("loss")} AS losses,
        {total("margin")} AS goal_difference, {total("3 * win + draw")} AS points
    FROM {_SIDES_WITH_COMPETITION} GROUP BY ALL)
"""

ROSTER_CHANGES = f"""
WITH ordered AS (
    SELECT competition_id, id, row_number() OVER w AS n, lag(id) OVER w AS previous_id
    FROM stored_seasons WINDOW w AS (PARTITION BY competition_id ORDER BY start_date, id)),
after AS (SELECT o.*, team_id FROM ordered o JOIN {ROSTER} ON season_id = id),
before AS (SELECT o.*, team_id FROM ordered o JOIN {ROSTER} ON season_id = previous_id),
moves AS (
    SELECT *, 'joined' AS change FROM (FROM after EXCEPT FROM before)
    UNION ALL SELECT *, 'left' FROM (FROM before EXCEPT FROM after))
SELECT competition_id, id AS season_id, previous_id AS previous_season_id, team_id, change,
    (SELECT count(*) FROM after a WHERE a.competition_id = m.competition_id AND a.team_id = m.team_id AND a.n < m.n)
        AS earlier_seasons
FROM moves m WHERE n > 1
"""

_IS_OPEN = """status IN (
    'SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'EXTRA_TIME', 'PENALTY_SHOOTOUT', 'SUSPENDED', 'POSTPONED')"""

TITLE_RACE = f"""
SELECT *, max(points) OVER season - points AS points_behind, max_points >= max(points) OVER season AS can_catch_leader,
    coalesce(points > max(max_points) OVER rivals, true) AS clinched
FROM (
    SELECT season_id, team_id, {total("if(status = 'FINISHED', 3 * win + draw, 0)")} AS points,
        count(*) FILTER ({_IS_OPEN}) AS remaining, points + 3 * remaining AS max_points
    FROM {ROSTER} LEFT JOIN {match_sides_sql("stored_matches")} USING (season_id, team_id)
    WHERE season_id IN (SELECT season_id FROM stored_matches WHERE {_IS_OPEN}) GROUP BY 1, 2)
WINDOW season AS (PARTITION BY season_id),
    rivals AS (PARTITION BY season_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

STRENGTH_OF_SCHEDULE = f"""
WITH games AS (
    SELECT *, sum(3 * win + draw) OVER team - sum(3 * win + draw) OVER pair AS other_points,
        count(*) OVER team - count(*) OVER pair AS other_matches
    FROM {match_sides_sql(DECIDED_MATCHES)}
    WINDOW team AS (PARTITION BY season_id, team_id), pair AS (PARTITION BY season_id, team_id, opponent_id))
SELECT g.season_id, g.team_id, count(*) AS played, avg(3 * g.win + g.draw) AS points_per_match,
    count(nullif(o.other_matches, 0)) AS rated_matches,
    avg(o.other_points / nullif(o.other_matches, 0)) AS opponent_strength
FROM games g JOIN games o ON o.match_id = g.match_id AND o.team_id = g.opponent_id GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings, {total("win")} AS a_wins,
    {total("draw")} AS draws, {total("loss")} AS b_wins, {total("scored")} AS a_goals, {total("conceded")} AS b_goals,
    last(match_id ORDER BY utc_date, match_id) AS last_match_id, max(utc_date) AS last_played
FROM {match_sides_sql(FINISHED_MATCHES)} WHERE team_id < opponent_id GROUP BY ALL
"""

_RESULT_CODES = f"(SELECT *, ['L', 'D', 'W'][1 + draw + 2 * win] AS result FROM {match_sides_sql(DECIDED_MATCHES)})"

TEAM_FORM = f"""
SELECT match_id, team_id, result, coalesce(string_agg(result, '') OVER five, '') AS form,
    coalesce(sum(3 * win + draw) OVER five, 0)::INT AS form_points,
    (timezone('UTC', utc_date)::DATE - timezone('UTC', max(utc_date) OVER five)::DATE)::INT AS rest_days
FROM {_RESULT_CODES}
WINDOW five AS (PARTITION BY team_id ORDER BY utc_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def _longest_streak_sql(pattern: str) -> str:
    return f"coalesce(list_max([length(run) FOR run IN regexp_extract_all(career, '{pattern}+')]), 0)"


TEAM_STREAKS = f"""
SELECT team_id, length(career) AS played, longest_winning, {_longest_streak_sql("[WD]")} AS longest_unbeaten,
    {_longest_streak_sql("L")} AS longest_losing,
    if(longest_winning > 0, ids[strpos(career, repeat('W', longest_winning))], NULL) AS winning_start_id,
    career[-1] AS current_result, length(career) - length(rtrim(career, career[-1])) AS current_length
FROM (
    SELECT *, {_longest_streak_sql("W")} AS longest_winning FROM (
        SELECT team_id, string_agg(result, '' ORDER BY utc_date, match_id) AS career,
            list(match_id ORDER BY utc_date, match_id) AS ids
        FROM {_RESULT_CODES} GROUP BY team_id))
"""
