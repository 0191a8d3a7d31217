"""The player register: profile revisions merged into one current row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTER_COLUMNS = (
    "player_id",
    "updated_at",
    "name",
    "short_name",
    "birth_area",
    "birth_date",
    "foot",
    "role",
    "height",
    "weight",
    "passport_area",
    "current_team_id",
)

# Birth dates arrive as year-month-day or day/month/year text.
BIRTH_DATE_PATTERNS = ("yyyy-MM-dd", "dd/MM/yyyy")


def birth_date(text: Column) -> Column:
    """Parse a birth date written in either accepted pattern, else null."""
    return F.coalesce(*[F.try_to_date(text, p) for p in BIRTH_DATE_PATTERNS])


def latest_revisions(players: DataFrame) -> DataFrame:
    """One row per player_id: the revision with the latest updated_at.

    Rows equal in (player_id, updated_at) are copies, so ties are harmless.
    A partial aggregate per input partition keeps only one candidate row per
    player before the shuffle.
    """
    cols = [c for c in players.columns if c != "player_id"]
    latest = F.max_by(F.struct(*cols), F.col("updated_at")).alias("r")
    return players.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(latest).select("player_id", "r.*")


def current_register(players: DataFrame) -> DataFrame:
    """Current player table with the birth date typed as a date."""
    current = latest_revisions(players.select(*REGISTER_COLUMNS))
    return current.withColumn("birth_date", birth_date(F.col("birth_date"))).select(*REGISTER_COLUMNS)


def normalised_role(role: Column) -> Column:
    """Role trimmed and lower-cased, so spelling variants group together."""
    return F.lower(F.trim(role))


def profile_seed(spark, register: DataFrame, view: str = "player_register", column: str = "new_col") -> DataFrame:
    """Register the player table as a view and start each player at zero.

    The descriptive columns are dropped; the result (player_id, zero) is the
    base that per-player totals are added to, so players without events keep
    a row.  Written in SQL against the registered view.
    """
    register.select("player_id").createOrReplaceTempView(view)
    return spark.sql(f"SELECT DISTINCT player_id, 0 AS {column} FROM {view} WHERE player_id IS NOT NULL")
