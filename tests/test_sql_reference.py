"""Each job against the DuckDB statement that states the same result."""

import pytest

from touchline.plans import attacks, audits, feed, live, loads, matches, ratings, reports, rosters, scores
from tests.helpers import assert_same_rows, duck

CASES = [
    (scores.match_scorecard, scores.MATCH_SCORECARD_SQL),
    (scores.event_flags, scores.EVENT_FLAGS_SQL),
    (scores.player_counters_report, scores.PLAYER_COUNTERS_SQL),
    (scores.pass_accuracy, scores.PASS_ACCURACY_SQL),
    (scores.duel_effectiveness, scores.DUEL_EFFECTIVENESS_SQL),
    (scores.duel_effectiveness_as_written, scores.DUEL_EFFECTIVENESS_AS_WRITTEN_SQL),
    (scores.shot_effectiveness, scores.SHOT_EFFECTIVENESS_SQL),
    (scores.shot_effectiveness_as_written, scores.SHOT_EFFECTIVENESS_AS_WRITTEN_SQL),
    (scores.free_kick_effectiveness, scores.FREE_KICK_EFFECTIVENESS_SQL),
    (scores.free_kick_effectiveness_as_written, scores.FREE_KICK_EFFECTIVENESS_AS_WRITTEN_SQL),
    (scores.discipline, scores.DISCIPLINE_SQL),
    (scores.discipline_as_written, scores.DISCIPLINE_AS_WRITTEN_SQL),
    (scores.contribution, scores.CONTRIBUTION_SQL),
    (scores.contribution_as_written, scores.CONTRIBUTION_AS_WRITTEN_SQL),
    (scores.performance, scores.PERFORMANCE_SQL),
    (scores.performance_as_written, scores.PERFORMANCE_AS_WRITTEN_SQL),
    (scores.normalised_contribution_report, scores.NORMALISED_CONTRIBUTION_SQL),
    (scores.normalised_contribution_as_written, scores.NORMALISED_CONTRIBUTION_AS_WRITTEN_SQL),
    (scores.contribution_with_team, scores.CONTRIBUTION_WITH_TEAM_SQL),
    (scores.contribution_preview, scores.CONTRIBUTION_PREVIEW_SQL),
    (rosters.roster_report, rosters.ROSTER_SQL),
    (rosters.roster_csv, rosters.ROSTER_CSV_SQL),
    (rosters.squad_list_report, rosters.SQUAD_LIST_SQL),
    (rosters.roster_head_report, rosters.ROSTER_HEAD_SQL),
    (rosters.roster_store, rosters.ROSTER_STORE_SQL),
    (audits.goals_reconciliation, audits.GOALS_RECONCILIATION_SQL),
    (audits.score_reconciliation, audits.SCORE_RECONCILIATION_SQL),
    (audits.unrostered_event_players, audits.UNROSTERED_EVENT_PLAYERS_SQL),
    (audits.substitution_anomalies, audits.SUBSTITUTION_ANOMALIES_SQL),
    (audits.unknown_codes_report, audits.UNKNOWN_CODES_REPORT_SQL),
    (audits.archive_match_coverage, audits.ARCHIVE_MATCH_COVERAGE_SQL),
    (reports.team_match_contribution, reports.TEAM_MATCH_CONTRIBUTION_SQL),
    (reports.player_season_table, reports.PLAYER_SEASON_TABLE_SQL),
    (reports.top_performers_per_match, reports.TOP_PERFORMERS_PER_MATCH_SQL),
    (reports.player_form_rolling, reports.PLAYER_FORM_ROLLING_SQL),
    (reports.role_contribution_summary, reports.ROLE_CONTRIBUTION_SUMMARY_SQL),
    (reports.contribution_by_match, reports.CONTRIBUTION_BY_MATCH_SQL),
    (reports.player_contribution_overall, reports.PLAYER_CONTRIBUTION_OVERALL_SQL),
    (reports.registered_player_contribution, reports.REGISTERED_PLAYER_CONTRIBUTION_SQL),
    (reports.events_by_type_and_tag, reports.EVENTS_BY_TYPE_AND_TAG_SQL),
    (reports.player_profile_seed, reports.PLAYER_PROFILE_SEED_SQL),
    (reports.events_with_match, reports.EVENTS_WITH_MATCH_SQL),
    (matches.league_table, matches.LEAGUE_TABLE_SQL),
    (matches.pass_network, matches.PASS_NETWORK_SQL),
    (attacks.possessions, attacks.POSSESSIONS_SQL),
    (ratings.player_plus_minus, ratings.PLAYER_PLUS_MINUS_SQL),
    (ratings.similar_players, ratings.SIMILAR_PLAYERS_SQL),
    (loads.event_archive_load, loads.EVENT_ARCHIVE_LOAD_SQL),
    (loads.match_archive_load, loads.MATCH_ARCHIVE_LOAD_SQL),
    (loads.player_register_upsert, loads.PLAYER_REGISTER_UPSERT_SQL),
    (loads.scorecard_upsert, loads.SCORECARD_UPSERT_SQL),
    (feed.feed_decode, feed.FEED_DECODE_SQL),
    (feed.feed_rejects, feed.FEED_REJECTS_SQL),
    (feed.feed_record_counts, feed.FEED_RECORD_COUNTS_SQL),
    (feed.feed_events, feed.FEED_EVENTS_SQL),
    (feed.feed_events_as_written, feed.FEED_EVENTS_AS_WRITTEN_SQL),
    (feed.feed_late_events, feed.FEED_LATE_EVENTS_SQL),
    (feed.feed_matches, feed.FEED_MATCHES_SQL),
    (feed.feed_rosters, feed.FEED_ROSTERS_SQL),
    (feed.feed_match_scorecard, feed.FEED_MATCH_SCORECARD_SQL),
    (live.live_contribution_batches, live.LIVE_CONTRIBUTION_BATCHES_SQL),
    (live.live_contribution_batches_as_written, live.LIVE_CONTRIBUTION_BATCHES_AS_WRITTEN_SQL),
    (live.live_player_discipline, live.LIVE_PLAYER_DISCIPLINE_SQL),
    (live.live_normalised_performance, live.LIVE_NORMALISED_PERFORMANCE_SQL),
    (live.feed_archive_sync, live.FEED_ARCHIVE_SYNC_SQL),
    (live.live_scoreboard, live.LIVE_SCOREBOARD_SQL),
    (live.stream_match_scores, live.STREAM_MATCH_SCORES_SQL),
    (live.stream_window_scores, live.STREAM_WINDOW_SCORES_SQL),
    (rosters.roster_json, rosters.ROSTER_JSON_SQL),
    (loads.feed_replay_export, loads.FEED_REPLAY_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir).execute(sql).df())
