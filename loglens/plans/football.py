"""Football-result jobs over match rows of nine text columns.

Goal columns are text; a value counts only when it is one or more ASCII
digits, so unplayed matches ('' or NULL) add nothing. Team names are compared
exactly, trailing spaces and case included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.numbers import digits_to_long
from loglens.operators.relational import top_k
from loglens.sources.files import read_table, scan_delimited_with_header

MATCHES_TABLE = "matches"

# Header of a '::'-delimited results file: the nine column names in file order.
MATCH_HEADER = "::".join([
    "match_id", "season", "matchday", "home_team", "away_team",
    "home_goals", "away_goals", "match_date", "stamp",
])


def read_results(spark: SparkSession, path: str, header: str = MATCH_HEADER) -> DataFrame:
    """'::'-delimited results into nullable strings, the last field trimmed."""
    return scan_delimited_with_header(spark, path, header, "::", trim_last=True)


def sides(matches: DataFrame) -> DataFrame:
    """Each match twice: once for the home side and once for the away side."""
    home = F.struct(F.col("home_team").alias("team"), F.col("home_goals").alias("goals_for"),
                    F.col("away_goals").alias("goals_against"), F.lit(True).alias("is_home"))
    away = F.struct(F.col("away_team").alias("team"), F.col("away_goals").alias("goals_for"),
                    F.col("home_goals").alias("goals_against"), F.lit(False).alias("is_home"))
    return matches.select("season", F.inline(F.array(home, away)))


def busiest_team(matches: DataFrame) -> Column:
    """Scalar subquery: the team with the most sides played (ties by name)."""
    counts = (sides(matches).where(F.col("team").isNotNull())
              .groupBy("team").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, [F.desc("n"), F.asc("team")], 1).select("team").scalar()


def _team(matches: DataFrame, team: str | None) -> Column:
    return F.lit(team) if team is not None else busiest_team(matches)


def best_away_season(matches: DataFrame, team: str | None = None) -> DataFrame:
    """The team's largest season total of away goals; no row if it never plays away."""
    per_season = (matches.where(F.col("away_team") == _team(matches, team))
                  .groupBy("season").agg(F.sum(digits_to_long("away_goals")).alias("goles")))
    return top_k(per_season, [F.desc_nulls_last("goles")], 1).select("goles")


def seasons_per_team(matches: DataFrame, teams: Sequence[str] | None = None,
                     spark: SparkSession | None = None) -> DataFrame:
    counts = (sides(matches).where(F.col("team").isNotNull())
              .groupBy("team").agg(F.count_distinct("season").alias("seasons")))
    if teams is None:
        return counts
    session = spark or matches.sparkSession
    wanted = session.createDataFrame([(t,) for t in teams], "team string")
    return (wanted.join(counts, "team", "left")
            .select("team", F.coalesce("seasons", F.lit(0)).cast("bigint").alias("seasons")))


def matches_of_team(matches: DataFrame, team: str | None = None) -> DataFrame:
    t = _team(matches, team)
    return matches.where((F.col("home_team") == t) | (F.col("away_team") == t))


def goals_per_team_season(matches: DataFrame) -> DataFrame:
    return (sides(matches).where(F.col("team").isNotNull() & F.col("season").isNotNull())
            .groupBy("team", "season").agg(
                F.count(F.lit(1)).alias("matches"),
                F.coalesce(F.sum(digits_to_long("goals_for")), F.lit(0)).cast("bigint").alias("goals_for"),
                F.coalesce(F.sum(digits_to_long("goals_against")), F.lit(0)).cast("bigint").alias("goals_against"),
            ))


def league_table(matches: DataFrame, win_points: int = 3) -> DataFrame:
    """Every season's final table: `win_points` for a win, one for a draw.

    Repeated rows of a match count once, matches without a full result not at all. Equal points are decided by
    goal difference, then goals scored, then name.
    """
    played = (matches.select("season", "home_team", "away_team", "home_goals", "away_goals", "match_id").distinct()
              .withColumn("home_goals", digits_to_long("home_goals")).withColumn("away_goals", digits_to_long("away_goals"))
              .dropna(subset=["season", "home_team", "away_team", "home_goals", "away_goals"]))
    ahead = F.col("goals_for") - F.col("goals_against")
    totals = sides(played).groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(ahead > 0).alias("won"), F.count_if(ahead == 0).alias("drawn"),
        F.count_if(ahead < 0).alias("lost"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
    ).withColumn("points", F.col("won") * win_points + F.col("drawn"))
    ranking = Window.partitionBy("season").orderBy(F.desc("points"), ahead.desc(), F.desc("goals_for"), "team")
    return totals.select("season", F.row_number().over(ranking).alias("position"), "team", "played", "won", "drawn", "lost",
                         "goals_for", "goals_against", "points")


def summary_per_season(matches: DataFrame) -> DataFrame:
    """Matches, distinct teams and goals per season, from one pass over the sides."""
    return (sides(matches).groupBy("season").agg(
        F.count_if(F.col("is_home")).cast("bigint").alias("matches"),
        F.count_distinct("team").alias("teams"),
        F.coalesce(F.sum(digits_to_long("goals_for")), F.lit(0)).cast("bigint").alias("goals"),
    ).orderBy(F.asc_nulls_last("season")))


# --- jobs over a data folder -----------------------------------------------

def matches_scan(spark: SparkSession, path: str) -> DataFrame:
    return read_results(spark, path)


def away_goal_record(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Best away season of `team`; without one, of the team with the most matches."""
    return best_away_season(read_table(spark, data_dir, MATCHES_TABLE), team)


def team_season_counts(spark: SparkSession, data_dir: str,
                       teams: Sequence[str] | None = None) -> DataFrame:
    return seasons_per_team(read_table(spark, data_dir, MATCHES_TABLE), teams, spark)


def team_matches(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Results of `team`; without one, of the team with the most matches."""
    return matches_of_team(read_table(spark, data_dir, MATCHES_TABLE), team)


def team_season_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals_per_team_season(read_table(spark, data_dir, MATCHES_TABLE))


def season_league_table(spark: SparkSession, data_dir: str, win_points: int = 3) -> DataFrame:
    return league_table(read_table(spark, data_dir, MATCHES_TABLE), win_points)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_per_season(read_table(spark, data_dir, MATCHES_TABLE))


# --- the same results stated in SQL (DuckDB dialect), over the `matches` table -------------------------

_SIDES = """
WITH sides AS (
  SELECT season, home_team AS team, home_goals AS goals_for, away_goals AS goals_against, true AS is_home
  FROM matches
  UNION ALL
  SELECT season, away_team, away_goals, home_goals, false FROM matches
), busiest AS (
  SELECT team FROM sides WHERE team IS NOT NULL GROUP BY team ORDER BY count(*) DESC, team LIMIT 1
)
"""

_GOALS = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

MATCHES_SCAN_SQL = """
WITH lines AS (
  SELECT string_split(concat_ws('::', coalesce(match_id, ''), coalesce(season, ''), coalesce(matchday, ''),
           coalesce(home_team, ''), coalesce(away_team, ''), coalesce(home_goals, ''),
           coalesce(away_goals, ''), coalesce(match_date, ''), coalesce(stamp, '')), '::') AS f
  FROM matches)
SELECT f[1] AS match_id, f[2] AS season, f[3] AS matchday, f[4] AS home_team, f[5] AS away_team,
       f[6] AS home_goals, f[7] AS away_goals, f[8] AS match_date,
       regexp_replace(f[9], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS stamp
FROM lines"""

AWAY_GOAL_RECORD_SQL = _SIDES + f"""
, per_season AS (
  SELECT season, sum({_GOALS.format(c="away_goals")}) AS goles FROM matches
  WHERE away_team = (SELECT team FROM busiest) GROUP BY season)
SELECT CAST(goles AS BIGINT) AS goles FROM per_season ORDER BY goles DESC NULLS LAST LIMIT 1"""

TEAM_SEASON_COUNTS_SQL = _SIDES + """
SELECT team, count(DISTINCT season) AS seasons FROM sides WHERE team IS NOT NULL GROUP BY team"""

TEAM_MATCHES_SQL = _SIDES + """
SELECT * FROM matches WHERE home_team = (SELECT team FROM busiest) OR away_team = (SELECT team FROM busiest)"""

TEAM_SEASON_GOALS_SQL = _SIDES + f"""
SELECT team, season, count(*) AS matches,
       CAST(coalesce(sum({_GOALS.format(c="goals_for")}), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum({_GOALS.format(c="goals_against")}), 0) AS BIGINT) AS goals_against
FROM sides WHERE team IS NOT NULL AND season IS NOT NULL GROUP BY team, season"""

SEASON_SUMMARY_SQL = _SIDES + f"""
SELECT season, CAST(count_if(is_home) AS BIGINT) AS matches, count(DISTINCT team) AS teams,
       CAST(coalesce(sum({_GOALS.format(c="goals_for")}), 0) AS BIGINT) AS goals
FROM sides GROUP BY season ORDER BY season ASC NULLS LAST"""

LEAGUE_TABLE_SQL = """
WITH played AS (
  SELECT DISTINCT match_id, season, home_team, away_team, TRY_CAST(home_goals AS BIGINT) AS h, TRY_CAST(away_goals AS BIGINT) AS a
  FROM matches
  WHERE season IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND regexp_full_match(home_goals, '[0-9]+') AND regexp_full_match(away_goals, '[0-9]+')
), sides AS (
  SELECT season, home_team AS team, h AS f, a AS g FROM played UNION ALL SELECT season, away_team, a, h FROM played
), totals AS (
  SELECT season, team, count(*) AS played, count_if(f > g)::BIGINT AS won, count_if(f = g)::BIGINT AS drawn,
         count_if(f < g)::BIGINT AS lost, sum(f)::BIGINT AS goals_for, sum(g)::BIGINT AS goals_against
  FROM sides GROUP BY season, team)
SELECT season, (row_number() OVER (PARTITION BY season ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                                   goals_for DESC, team))::INTEGER AS position,
       team, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM totals"""
