"""Team sheets flattened to rosters with playing-time factors.

A sheet holds, per team (keyed by team id as text), a bench list, a lineup list
and a substitutions list.  Everything here is computed inside the sheet's own
row with higher-order functions (``transform``, ``filter``, ``array_sort``), so
building a roster never shuffles: each match's entries come from one input row.

Playing-time factor: 0.0 on the bench, 1.05 in the lineup; then each
substitution of the same team with a minute m, in list order, gives its player
coming on (90 - m) / 90 and then its player going off m / 90, so the last
substitution naming a player wins.  Values are not clamped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BENCH_FACTOR = 0.0
LINEUP_FACTOR = 1.05
FULL_MATCH_MINUTES = 90

_EMPTY_ENTRIES = "array<struct<playerId:bigint,goals:string,ownGoals:string,yellowCards:string,redCards:string>>"
_EMPTY_SUBS = "array<struct<playerIn:bigint,playerOut:bigint,minute:int>>"


def _by_key(left: Column, right: Column) -> Column:
    return F.when(left["key"] < right["key"], -1).when(left["key"] > right["key"], 1).otherwise(0)


def sorted_teams(teams_data: Column) -> Column:
    """Map entries of ``teams_data`` as an array sorted by team id text."""
    entries = F.map_entries(teams_data)
    return F.coalesce(F.array_sort(entries, _by_key), F.array())


def _factor(player: Column, base: Column, subs: Column) -> Column:
    naming = F.filter(
        subs,
        lambda s: s["minute"].isNotNull() & ((s["playerIn"] == player) | (s["playerOut"] == player)),
    )
    last = F.try_element_at(naming, F.lit(-1))
    minute = last["minute"].cast("double")
    went_off = F.coalesce(last["playerOut"] == player, F.lit(False))
    return (
        F.when(last.isNull(), base)
        .when(went_off, minute / F.lit(float(FULL_MATCH_MINUTES)))
        .otherwise((F.lit(float(FULL_MATCH_MINUTES)) - minute) / F.lit(float(FULL_MATCH_MINUTES)))
    )


def _team_entries(team: Column) -> Column:
    formation = team["value"]["formation"]
    bench = F.coalesce(formation["bench"], F.array().cast(_EMPTY_ENTRIES))
    lineup = F.coalesce(formation["lineup"], F.array().cast(_EMPTY_ENTRIES))
    subs = F.coalesce(formation["substitutions"], F.array().cast(_EMPTY_SUBS))
    n_bench = F.size(bench)
    squad = F.concat(bench, lineup)

    def entry(e: Column, i: Column) -> Column:
        role = F.when(i < n_bench, F.lit("bench")).otherwise(F.lit("lineup"))
        base = F.when(i < n_bench, F.lit(BENCH_FACTOR)).otherwise(F.lit(LINEUP_FACTOR))
        player = e["playerId"]
        named = F.exists(subs, lambda s: s["minute"].isNotNull() & ((s["playerIn"] == player) | (s["playerOut"] == player)))
        return F.struct(
            team["key"].alias("team_id"),
            i.alias("entry_index"),
            player.alias("player_id"),
            role.alias("squad_role"),
            _factor(player, base, subs).alias("factor"),
            F.coalesce(named, F.lit(False)).alias("substituted"),
            e["goals"].alias("goals_text"),
        )

    return F.filter(F.transform(squad, entry), lambda x: x["player_id"].isNotNull())


def squad_entries(teams_data: Column) -> Column:
    """All roster entries of a sheet, ordered by (team_id text, entry_index)."""
    return F.flatten(F.transform(sorted_teams(teams_data), _team_entries))


_ENTRY_COLUMNS = ("team_id", "entry_index", "player_id", "squad_role", "factor")


def _with_entries(sheets: DataFrame) -> DataFrame:
    """Project each sheet's entries once, so later steps refer to a column."""
    return sheets.select("match_id", squad_entries(F.col("teams_data")).alias("entries"))


def _entry_rows(with_entries: DataFrame, entries: Column) -> DataFrame:
    return with_entries.select("match_id", F.inline(entries)).select(
        "match_id",
        *_ENTRY_COLUMNS,
        F.expr("try_cast(goals_text as int)").alias("goals"),
        "goals_text",
        "substituted",
    )


def roster(sheets: DataFrame) -> DataFrame:
    """One row per squad member of each sheet: factor, role and goals.

    ``sheets`` has ``match_id`` and ``teams_data``; pass the first sheet per
    match (see ``first_sheets``) for the authoritative roster.
    """
    return _entry_rows(_with_entries(sheets), F.col("entries"))


def first_entries(sheets: DataFrame) -> DataFrame:
    """Each player's first roster entry per match, by (team_id text, index).

    A player listed twice (both teams, or bench and lineup) keeps only the
    earliest entry.  Decided inside the sheet row, so no shuffle is needed.
    """
    with_entries = _with_entries(sheets).withColumn(
        "players", F.transform(F.col("entries"), lambda e: e["player_id"])
    )
    first = F.filter(
        F.col("entries"), lambda e, i: F.array_position(F.col("players"), e["player_id"]) == i + F.lit(1)
    )
    return _entry_rows(with_entries, first)


def roster_csv_line(entries: DataFrame) -> Column:
    """The side-file text of an entry: player, factor, team, goals, each + ','.

    The factor is printed as the legacy side file holds it: ``0`` for a bench
    player no substitution names (an integer there), otherwise the shortest
    decimal that reads back as the same double.  Goals are the text received.
    """
    factor_text = F.when(
        (F.col("squad_role") == "bench") & ~F.col("substituted"), F.lit("0")
    ).otherwise(F.col("factor").cast("string"))
    goals_text = F.coalesce(F.col("goals_text"), F.lit("None"))
    return F.concat(
        F.col("player_id").cast("string"), F.lit(","),
        factor_text, F.lit(","),
        F.col("team_id"), F.lit(","),
        goals_text, F.lit(","),
    )


def roster_json_text() -> Column:
    """An entry as a JSON object: playerId, contri, teamId, goals (text)."""
    record = F.struct(
        F.col("player_id").alias("playerId"),
        F.col("factor").alias("contri"),
        F.col("team_id").alias("teamId"),
        F.col("goals_text").alias("goals"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def squad_list(sheets: DataFrame) -> DataFrame:
    """Per sheet, the distinct player ids in order of first appearance."""
    ids = F.array_distinct(F.transform(F.col("entries"), lambda e: e["player_id"].cast("string")))
    return _with_entries(sheets).select(
        "match_id",
        F.size(ids).alias("players"),
        F.array_join(ids, ",").alias("player_ids"),
    )


def roster_head(sheets: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` roster entries of each sheet, ranked 1..n."""
    head = F.slice(F.col("entries"), 1, n)
    return _with_entries(sheets).select("match_id", F.posexplode(head).alias("pos", "e")).select(
        "match_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("e.team_id").alias("team_id"),
        F.col("e.entry_index").alias("entry_index"),
        F.col("e.player_id").alias("player_id"),
    )


def substitution_problems(sheets: DataFrame) -> DataFrame:
    """Substitutions that break the playing-time rules, one row per problem.

    minute_missing, past_90, in_not_on_sheet, out_not_on_sheet (player absent
    from that team's bench and lineup) and on_then_off (the player going off
    came on in an earlier substitution of the same team).
    """
    teams = sheets.select("match_id", F.explode(F.col("teams_data")).alias("team_id", "team"))
    formation = F.col("team.formation")
    bench = F.coalesce(formation["bench"], F.array().cast(_EMPTY_ENTRIES))
    lineup = F.coalesce(formation["lineup"], F.array().cast(_EMPTY_ENTRIES))
    subs = F.coalesce(formation["substitutions"], F.array().cast(_EMPTY_SUBS))
    squad_ids = F.transform(F.concat(bench, lineup), lambda e: e["playerId"])
    ins = F.transform(subs, lambda s: s["playerIn"])
    exploded = teams.select(
        "match_id",
        "team_id",
        squad_ids.alias("squad_ids"),
        ins.alias("ins"),
        F.posexplode(subs).alias("sub_index", "sub"),
    )
    on_sheet_in = F.coalesce(F.array_contains("squad_ids", F.col("sub.playerIn")), F.lit(False))
    on_sheet_out = F.coalesce(F.array_contains("squad_ids", F.col("sub.playerOut")), F.lit(False))
    earlier_ins = F.slice(F.col("ins"), 1, F.col("sub_index"))
    came_on_before = F.coalesce(F.array_contains(earlier_ins, F.col("sub.playerOut")), F.lit(False))
    minute = F.col("sub.minute")
    problems = F.array(
        F.when(minute.isNull(), F.lit("minute_missing")),
        F.when(minute > F.lit(FULL_MATCH_MINUTES), F.lit("past_90")),
        F.when(~on_sheet_in, F.lit("in_not_on_sheet")),
        F.when(~on_sheet_out, F.lit("out_not_on_sheet")),
        F.when(came_on_before, F.lit("on_then_off")),
    )
    return exploded.select(
        "match_id",
        "team_id",
        "sub_index",
        F.col("sub.playerIn").alias("player_in"),
        F.col("sub.playerOut").alias("player_out"),
        minute.alias("minute"),
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )
