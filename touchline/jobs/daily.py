"""The daily job: ingest each new run, rebuild the marts if all of its competitions loaded, then run the data tests.

Each stage ends in a single commit that also checkpoints its progress, so a restarted job repeats only the
interrupted stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.ingest.loads import assess
from touchline.jobs.ingestion import (
    find_backlog,
    ingest,
    ingestion_succeeded,
    run_successes,
    save_runs,
)
from touchline.jobs.publishing import STANDINGS, publish_marts, run_data_tests
from touchline.sources.tables import (
    create_league_tables,
    read_league_tables,
    read_responses,
)
from touchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("ingest", "marts", "tests")


def run_daily(
    warehouse: Warehouse,
    responses: DataFrame | None,
    stage: str | None = None,
    catch_up: bool = False,
) -> bool:
    """Run the whole job or a single stage from `STAGES`. Only ingestion requires `responses`.

    Args:
        catch_up: If several new runs succeeded, publish and test only the latest. The final tables and marts are
            the same, but the run log has no test outcome for the other runs.

    Returns:
        True if no competition was rejected and no data test failed. If no work is pending, returns the outcome of
        the last invocation that did any.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"Unknown stage {stage!r}; choose from {STAGES}.")
    create_league_tables(warehouse)
    if stage == "marts":
        return _publish_unless_failed(warehouse)
    if stage == "tests":
        return run_data_tests(warehouse)
    if responses is None:
        raise ValueError("Ingestion needs the landed responses.")
    if stage == "ingest":
        return ingest(warehouse, responses)
    return _run_all_stages(warehouse, responses, catch_up)


def _run_all_stages(warehouse: Warehouse, responses: DataFrame, catch_up: bool) -> bool:
    outcomes = [_finalise_latest_run(warehouse)]
    snapshot = warehouse.snapshot()
    backlog = find_backlog(responses, snapshot)
    load = (
        assess(backlog.responses, read_league_tables(snapshot), in_order=True)
        if backlog.runs
        else None
    )
    success_by_run = run_successes(load) if load else {}
    successful_runs = [run for run, succeeded in success_by_run.items() if succeeded]
    if STANDINGS not in snapshot and not successful_runs:
        # No run will publish, so build the initial marts from the current tables before failed runs add to them.
        outcomes.append(_publish_unless_failed(warehouse) and run_data_tests(warehouse))

    # A run that does not publish is committed with the next one that does, or otherwise with the final run.
    publishing_runs = successful_runs[-1:] if catch_up else successful_runs
    for batch_end in sorted({*publishing_runs, *backlog.runs[-1:]}):
        with warehouse.transaction() as txn:
            save_runs(
                txn,
                backlog,
                load,
                {
                    run: success_by_run.pop(run)
                    for run in list(success_by_run)
                    if run <= batch_end
                },
            )
        outcomes.append(_finalise_latest_run(warehouse))

    snapshot = warehouse.snapshot()
    return all(
        [
            *outcomes,
            ingestion_succeeded(snapshot),
            snapshot.marks.get("tests_passed", True),
        ]
    )


def _publish_unless_failed(warehouse: Warehouse) -> bool:
    if not warehouse.snapshot().marks.get("ingest_succeeded", True):
        logger.warning(
            "The marts stay as they are, because the latest run has rejected competitions."
        )
        return False
    publish_marts(warehouse)
    return True


def _finalise_latest_run(warehouse: Warehouse) -> bool:
    """Run any pending publish and test stages. Return False if the data tests run and fail."""
    job_state = warehouse.snapshot().marks
    if job_state.get("ingest_succeeded") and job_state.get("marts_due"):
        publish_marts(warehouse)
    if warehouse.snapshot().marks.get("tests_due"):
        return run_data_tests(warehouse)
    return True


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over all landed runs and return the final published standings."""
    warehouse = Warehouse.fresh(spark, "daily")
    create_league_tables(warehouse, data_dir)
    run_daily(warehouse, read_responses(spark, data_dir))
    snapshot = warehouse.snapshot()
    return (
        snapshot.table(STANDINGS)
        .select(
            "season_id",
            "team_id",
            "team_name",
            "position",
            "played",
            "points",
            "goals_for",
            "goal_difference",
        )
        .withColumn("published_seq", lit(snapshot.marks["published_seq"]).cast("long"))
    )
