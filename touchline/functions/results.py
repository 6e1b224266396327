"""Match outcome expressions. The outcome is always derived from the winner column, never from the score."""

from touchline.functions.sql import is_in
from touchline.schema import KNOWN_STATUSES, WINNERS

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1

# Only finished matches count; an awarded match earns no points.
IS_FINISHED = "status = 'FINISHED'"

# A finished match between two different teams with a valid winner value.
IS_DECIDED = (
    f"{IS_FINISHED} AND home_team_id <> away_team_id AND {is_in('winner', WINNERS)}"
)

HAS_SCORE = "home_goals IS NOT NULL AND away_goals IS NOT NULL"

HAS_KNOWN_STATUS = is_in("status", KNOWN_STATUSES)

# Both expressions are null if either side's goal count is null.
TOTAL_GOALS = "(CAST(home_goals AS BIGINT) + away_goals)"
HOME_MARGIN = "(CAST(home_goals AS BIGINT) - away_goals)"


def points_for(side: str) -> str:
    """Return the match points earned by `side`, a SQL expression that evaluates to 'HOME_TEAM' or 'AWAY_TEAM'."""
    return f"CASE winner WHEN {side} THEN {POINTS_FOR_WIN} WHEN 'DRAW' THEN {POINTS_FOR_DRAW} ELSE 0 END"
