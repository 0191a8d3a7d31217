"""Live jobs replayed over the archived feed table.

Each job streams ``feed_lines`` from the data folder with a 2-second trigger,
runs until every available line is processed, stops, and returns its results
table.  Results, rejects, rosters and checkpoints live below ``root``: a second call with
the same ``root`` resumes where the first stopped.  Without one, each call starts afresh in a
new folder under the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.metrics import AS_WRITTEN
from touchline.plans.feed import FEED_EVENTS_AS_WRITTEN_SQL, FEED_EVENTS_SQL, FIRST_FEED_RECORD
from touchline.plans.sqltext import DUEL_FIRST_TAG, counters_cte, metrics_cte, r5, roster_cte
from touchline.session import new_workspace
from touchline.sinks.tables import path_exists
from touchline.streaming import corrections, live

FEED_FILE = "feed_lines.parquet"


def run_until_drained(queries: list[StreamingQuery]) -> None:
    """Process every available line in each query, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def _replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable[[DataFrame, live.Outputs], StreamingQuery],
    with_rejects: bool,
    root: str | None = None,
) -> live.Outputs:
    out = live.Outputs(root or new_workspace(spark, name))
    lines = live.table_feed_stream(spark, f"{data_dir}/{FEED_FILE}")
    queries = [start(lines, out)]
    if with_rejects:
        queries.append(live.start_rejects(lines, out))
    run_until_drained(queries)
    return out


def _columns(spark: SparkSession, found: DataFrame | None, schema: str) -> DataFrame:
    """The named columns of ``found``; no rows if the feed had none."""
    if found is None:
        return spark.createDataFrame([], schema)
    return found.select(*(column.split()[0] for column in schema.split(", ")))


_BATCH = "batch_start timestamp, player_id long"
_METRICS = "pass_accuracy double, duel_effectiveness double, shot_effectiveness double"


def live_contribution_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Job 1: each player's metrics and contribution per 2-second feed batch."""
    out = _replay(spark, data_dir, "live_contribution_batches", live.start_batch_scores, with_rejects=True, root=root)
    return _columns(spark, live.batch_scores(spark, out), f"{_BATCH}, {_METRICS}, free_kick_effectiveness double, contribution double")


def live_contribution_batches_as_written(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Job 1 under the legacy rules: 12-key routing, first-tag duels, 3 metrics of 4."""
    out = _replay(spark, data_dir, "live_contribution_batches_as_written",
                  lambda lines, o: live.start_batch_scores(lines, o, AS_WRITTEN), with_rejects=False, root=root)
    return _columns(spark, live.batch_scores(spark, out, AS_WRITTEN), f"{_BATCH}, {_METRICS}, contribution double")


def live_player_discipline(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each player's fouls and own goals per 2-second feed batch."""
    out = _replay(spark, data_dir, "live_player_discipline",
                  lambda lines, o: live.start_batch_scores(lines, o, preview_rows=0), with_rejects=False, root=root)
    return _columns(spark, live.batch_scores(spark, out), f"{_BATCH}, fouls long, own_goals long")


def live_normalised_performance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Job 2: per batch, match and player, normalised contribution and performance."""
    out = _replay(spark, data_dir, "live_normalised_performance", live.start_normalised_performance, with_rejects=True, root=root)
    schema = ("batch_start timestamp, match_id long, player_id long, contribution double, fouls long, "
              "own_goals long, factor double, normalised_contribution double, performance double")
    return _columns(spark, live.normalised_performance(spark, out), schema)


def stream_match_scores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-match player scorecard from the feed, as of the last line."""
    out = _replay(spark, data_dir, "stream_match_scores", live.start_match_scores, with_rejects=True, root=root)
    schema = (f"match_id long, player_id long, {_METRICS}, free_kick_effectiveness double, fouls long, own_goals long, "
              "contribution double, performance double")
    return _columns(spark, live.match_scores(spark, out), schema)


def stream_window_scores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Player scores per 15-minute tumbling window of event time from the feed."""
    out = _replay(spark, data_dir, "stream_window_scores", live.start_window_scores, with_rejects=False, root=root)
    schema = (f"window_start timestamp, window_end timestamp, player_id long, events long, {_METRICS}, "
              "free_kick_effectiveness double, contribution double")
    return _columns(spark, live.window_scores(spark, out), schema)


def feed_archive_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The feed's events as archive rows: one per event id, with the values of its last line."""
    out = _replay(spark, data_dir, "feed_archive_sync", corrections.start_archive_sync, with_rejects=False, root=root)
    found = corrections.archived_events(out).read(spark)
    schema = ("id long, match_id long, player_id long, team_id long, event_code int, sub_event_code int, tag_ids array<int>, "
              "match_period string, event_sec double, ts timestamp, seq long, arrived_at timestamp, deliveries long")
    return _columns(spark, found and found.select("id", "record.*", "deliveries"), schema)


def live_scoreboard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The score of every match in the feed, right despite resent, corrected and late lines."""
    out = _replay(spark, data_dir, "live_scoreboard", corrections.start_scoreboard, with_rejects=False, root=root)
    return _columns(spark, corrections.scoreboard(spark, out), "match_id long, team_id long, score long, last_goal_at timestamp")


# --- DuckDB reference statements: one batch computation over the whole feed -------


_BATCH_START_SQL = "make_timestamp((epoch_us(f.arrived_at) // 2000000) * 2000000)"


def _feed_events(events_sql: str, where: str) -> str:
    return f"""
fe AS (
  SELECT e.*, f.arrived_at, {_BATCH_START_SQL} AS batch_start,
         make_timestamp((epoch_us(e.ts) // 900000000) * 900000000) AS window_start
  FROM ({events_sql}) e JOIN feed_lines f USING (seq)
  WHERE {where}
)"""


_FE = _feed_events(FEED_EVENTS_SQL, "e.player_id IS NOT NULL")

LIVE_CONTRIBUTION_BATCHES_SQL = f"""
WITH {_FE}, {counters_cte(where="true", by="batch_start, player_id", source="fe", ids="tag_ids")}, {metrics_cte()}
SELECT batch_start, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness,
       contribution
FROM scores
"""

LIVE_PLAYER_DISCIPLINE_SQL = f"""
WITH {_FE}
SELECT batch_start, player_id, count(*) FILTER (event_code = 2) AS fouls,
       count(*) FILTER (list_contains(tag_ids, 102)) AS own_goals
FROM fe GROUP BY batch_start, player_id
"""

_FE_AS_WRITTEN = _feed_events(FEED_EVENTS_AS_WRITTEN_SQL, "e.player_id IS NOT NULL")
_AS_WRITTEN_CONTRIBUTION = r5("(" + r5("pass_accuracy + duel_effectiveness") + " + shot_effectiveness) / 4::DOUBLE")

LIVE_CONTRIBUTION_BATCHES_AS_WRITTEN_SQL = f"""
WITH {_FE_AS_WRITTEN}, {counters_cte(where="true", by="batch_start, player_id", source="fe", ids="tag_ids")}, {metrics_cte()},
aw AS (
  SELECT batch_start, player_id, pass_accuracy, {DUEL_FIRST_TAG} AS duel_effectiveness, shot_effectiveness
  FROM scores WHERE passes > 0 AND duels > 0 AND shots_on_target > 0
)
SELECT batch_start, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness,
       {_AS_WRITTEN_CONTRIBUTION} AS contribution
FROM aw
"""

_FE_MATCH = _feed_events(FEED_EVENTS_SQL, "e.player_id IS NOT NULL AND e.match_id IS NOT NULL")

STREAM_MATCH_SCORES_SQL = f"""
WITH {_FE_MATCH}, {counters_cte(where="true", source="fe", ids="tag_ids")}, {metrics_cte()}
SELECT match_id, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness,
       fouls, own_goals, contribution, performance
FROM scores
"""

_FE_WINDOW = _feed_events(FEED_EVENTS_SQL, "e.player_id IS NOT NULL AND e.ts IS NOT NULL")

STREAM_WINDOW_SCORES_SQL = f"""
WITH {_FE_WINDOW}, {counters_cte(where="true", by="window_start, player_id", source="fe", ids="tag_ids")}, {metrics_cte()}
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, player_id, events, pass_accuracy,
       duel_effectiveness, shot_effectiveness, free_kick_effectiveness, contribution
FROM scores
"""

_FIRST_RECORD_WITH_BATCH = f"""
  SELECT *, make_timestamp((epoch_us(arrived_at) // 2000000) * 2000000) AS record_batch FROM ({FIRST_FEED_RECORD})"""

LIVE_NORMALISED_PERFORMANCE_SQL = f"""
WITH {_FE_MATCH}, {counters_cte(where="true", by="batch_start, match_id, player_id", source="fe", ids="tag_ids")},
{metrics_cte()}, {roster_cte(_FIRST_RECORD_WITH_BATCH)},
joined AS (
  SELECT s.batch_start, s.match_id, s.player_id, s.contribution, s.fouls, s.own_goals, s.performance,
         CASE WHEN sh.record_batch <= s.batch_start THEN f.factor END AS factor
  FROM scores s
  LEFT JOIN first_entry f ON f.match_id = s.match_id AND f.player_id = s.player_id
  LEFT JOIN sheet sh ON sh.match_id = s.match_id
)
SELECT batch_start, match_id, player_id, contribution, fouls, own_goals, factor,
       CASE WHEN contribution * coalesce(factor, 1.0::DOUBLE) = 0 THEN 0.0::DOUBLE
            ELSE contribution * coalesce(factor, 1.0::DOUBLE) END AS normalised_contribution,
       performance
FROM joined
"""

_LAST_LINES = f"""
latest AS (
  SELECT e.*, f.arrived_at, count(*) OVER (PARTITION BY e.id) AS deliveries
  FROM ({FEED_EVENTS_SQL}) e JOIN feed_lines f USING (seq)
  WHERE e.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY f.arrived_at DESC, seq DESC) = 1
)"""

FEED_ARCHIVE_SYNC_SQL = f"""
WITH {_LAST_LINES}
SELECT id, match_id, player_id, team_id, event_code, sub_event_code, tag_ids, match_period, event_sec, ts, seq, arrived_at,
       deliveries
FROM latest
"""

LIVE_SCOREBOARD_SQL = f"""
WITH {_LAST_LINES},
marked AS (
  SELECT match_id, team_id, ts, list_contains(tag_ids, 102) AS own_goal,
         event_code IN (3, 10) AND list_contains(tag_ids, 1801) AND list_contains(tag_ids, 101) AS goal
  FROM latest WHERE match_id IS NOT NULL AND team_id IS NOT NULL
),
teams AS (SELECT DISTINCT match_id, team_id FROM marked)
SELECT t.match_id, t.team_id, count(m.match_id) AS score, max(m.ts) AS last_goal_at
FROM teams t LEFT JOIN marked m
  ON m.match_id = t.match_id AND (m.goal AND m.team_id = t.team_id OR m.own_goal AND m.team_id <> t.team_id)
GROUP BY ALL
"""
