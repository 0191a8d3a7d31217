"""Shared fragments of the DuckDB reference statements.

The reference statements restate what a job returns in plain SQL over the same
tables (registered as views under their table names).  Rounding uses
``printf('%.5f', x)``, which rounds by the exact binary value like the jobs.
"""


def r5(expr: str) -> str:
    """Five-place rounding by exact value, as a DuckDB expression."""
    return f"printf('%.5f', {expr})::DOUBLE"


def has(tag: int) -> str:
    """Whether the event's id list holds ``tag``."""
    return f"coalesce(list_contains(ids, {tag}), false)"


ARCHIVE_IDS = "coalesce(list_transform(tags, lambda t: t.id), [])"


def counters_cte(
    where: str = "match_id IS NOT NULL",
    by: str = "match_id, player_id",
    source: str = "match_events",
    ids: str = ARCHIVE_IDS,
) -> str:
    """``counters``: the conditional counts per key, as one CTE chain."""
    return f"""
ev AS (
  SELECT *, {ids} AS ids
  FROM {source} WHERE {where}
),
counters AS (
  SELECT {by},
    count(*)::BIGINT AS events,
    count(*) FILTER (WHERE event_code = 8)::BIGINT AS passes,
    count(*) FILTER (WHERE event_code = 8 AND {has(302)})::BIGINT AS key_passes,
    count(*) FILTER (WHERE event_code = 8 AND NOT {has(302)} AND {has(1801)})::BIGINT AS accurate_normal_passes,
    count(*) FILTER (WHERE event_code = 8 AND {has(302)} AND {has(1801)})::BIGINT AS accurate_key_passes,
    count(*) FILTER (WHERE event_code = 8 AND {has(1802)})::BIGINT AS inaccurate_passes,
    count(*) FILTER (WHERE event_code = 1)::BIGINT AS duels,
    count(*) FILTER (WHERE event_code = 1 AND {has(703)})::BIGINT AS duels_won,
    count(*) FILTER (WHERE event_code = 1 AND {has(702)})::BIGINT AS duels_neutral,
    count(*) FILTER (WHERE event_code = 1 AND coalesce(ids[1] = 703, false))::BIGINT AS duels_won_first,
    count(*) FILTER (WHERE event_code = 1 AND coalesce(ids[1] = 702, false))::BIGINT AS duels_neutral_first,
    count(*) FILTER (WHERE event_code = 10)::BIGINT AS shots,
    count(*) FILTER (WHERE event_code = 10 AND {has(1801)})::BIGINT AS shots_on_target,
    count(*) FILTER (WHERE event_code = 10 AND {has(1802)})::BIGINT AS shots_off_target,
    count(*) FILTER (WHERE event_code = 10 AND {has(1801)} AND {has(101)})::BIGINT AS shot_goals,
    count(*) FILTER (WHERE event_code = 3 AND {has(1801)})::BIGINT AS free_kicks_accurate,
    count(*) FILTER (WHERE event_code = 3 AND {has(1802)})::BIGINT AS free_kicks_inaccurate,
    count(*) FILTER (WHERE event_code = 3 AND sub_event_code = 35 AND {has(1801)} AND {has(101)})::BIGINT AS penalty_goals,
    count(*) FILTER (WHERE event_code = 2)::BIGINT AS fouls,
    count(*) FILTER (WHERE {has(102)})::BIGINT AS own_goals
  FROM ev GROUP BY {by}
)"""


PASS_ACCURACY = r5("(accurate_normal_passes + 2 * accurate_key_passes)::DOUBLE / NULLIF((passes - key_passes) + 2 * key_passes, 0)")
DUEL = r5("(duels_won + 0.5::DOUBLE * duels_neutral) / NULLIF(duels, 0)")
DUEL_FIRST_TAG = r5("(duels_won_first + 0.5::DOUBLE * duels_neutral_first) / NULLIF(duels, 0)")
SHOT = r5("(shot_goals + 0.5::DOUBLE * (shots_on_target - shot_goals)) / NULLIF(shots, 0)")
FREE_KICK = r5("(free_kicks_accurate + penalty_goals)::DOUBLE / NULLIF(free_kicks_accurate + free_kicks_inaccurate, 0)")


def metrics_cte(source: str = "counters") -> str:
    """``metrics``: the four corrected metrics and contribution per key."""
    contribution = r5(
        "(" + r5("(" + r5("coalesce(pass_accuracy, 0::DOUBLE) + coalesce(duel_effectiveness, 0::DOUBLE)")
                 + " + coalesce(shot_effectiveness, 0::DOUBLE))")
        + " + coalesce(free_kick_effectiveness, 0::DOUBLE)) / 4::DOUBLE"
    )
    return f"""
metrics0 AS (
  SELECT *, {PASS_ACCURACY} AS pass_accuracy, {DUEL} AS duel_effectiveness,
         {SHOT} AS shot_effectiveness, {FREE_KICK} AS free_kick_effectiveness
  FROM {source}
),
metrics AS (
  SELECT *, {contribution} AS contribution FROM metrics0
),
scores AS (
  SELECT *, contribution - (0.005::DOUBLE * fouls + 0.05::DOUBLE * own_goals) * contribution AS performance
  FROM metrics
)"""


FIRST_SHEET = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY received_at) AS rn
    FROM matches WHERE match_id IS NOT NULL
  ) WHERE rn = 1"""


def roster_cte(sheet: str = FIRST_SHEET) -> str:
    """``sheet`` (one record per match, default the first received) and
    ``roster`` (one row per entry) and ``first_entry`` (per match and player)."""
    return f"""
sheet AS ({sheet}
),
teams AS (
  SELECT match_id, unnest(map_keys(teams_data)) AS team_id, unnest(map_values(teams_data)) AS team
  FROM sheet
),
squad AS (
  SELECT match_id, team_id, team.formation.substitutions AS subs,
         coalesce(len(team.formation.bench), 0) AS n_bench,
         list_concat(coalesce(team.formation.bench, []), coalesce(team.formation.lineup, [])) AS entries
  FROM teams
),
entries AS (
  SELECT match_id, team_id, subs, n_bench,
         unnest(generate_series(0, len(entries) - 1)) AS entry_index,
         unnest(entries) AS e
  FROM squad WHERE len(entries) > 0
),
roster0 AS (
  SELECT match_id, team_id, entry_index::INTEGER AS entry_index, e.playerId AS player_id,
         CASE WHEN entry_index < n_bench THEN 'bench' ELSE 'lineup' END AS squad_role,
         CASE WHEN entry_index < n_bench THEN 0.0::DOUBLE ELSE 1.05::DOUBLE END AS base,
         list_filter(coalesce(subs, []), lambda s: s.minute IS NOT NULL AND (s.playerIn = e.playerId OR s.playerOut = e.playerId)) AS naming,
         e.goals AS goals_text
  FROM entries WHERE e.playerId IS NOT NULL
),
roster AS (
  SELECT match_id, team_id, entry_index, player_id, squad_role,
         CASE WHEN len(naming) = 0 THEN base
              WHEN naming[-1].playerOut = player_id THEN naming[-1].minute::DOUBLE / 90::DOUBLE
              ELSE (90 - naming[-1].minute)::DOUBLE / 90::DOUBLE END AS factor,
         TRY_CAST(goals_text AS INTEGER) AS goals, goals_text, len(naming) > 0 AS substituted
  FROM roster0
),
first_entry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, player_id ORDER BY team_id, entry_index) AS rn
    FROM roster
  ) WHERE rn = 1
)"""
