"""Postal-code jobs over zip records (zip_id, city, loc, pop, state): population, and nearest other codes.

Names are compared exactly as written: a lower-case state or a city with a
trailing space forms its own group.
"""

from __future__ import annotations

from math import asin

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.relational import sql_over_frames, top_k
from loglens.session import fresh_name
from loglens.sources.files import read_table, scan_json

ZIPS_TABLE = "zips"
EARTH_RADIUS = 6371.0

# The SQL form of the population filter, over a temporary view of zip records.
ZIPS_OVER_POPULATION_SQL = "SELECT * FROM {view} WHERE pop > {bound}"


def over_population(zips: DataFrame, bound: int = 10000) -> DataFrame:
    """Zip rows whose population is strictly above the bound."""
    return zips.where(F.col("pop") > F.lit(bound))


def over_population_sql(spark: SparkSession, zips: DataFrame, bound: int = 10000) -> DataFrame:
    """The same filter through SQL over a temporary view of the relation."""
    view = fresh_name("zips")
    query = ZIPS_OVER_POPULATION_SQL.format(view=view, bound=int(bound))
    return sql_over_frames(spark, query, **{view: zips})


def over_population_both_ways(spark: SparkSession, zips: DataFrame, bound: int = 10000) -> DataFrame:
    """The filter's rows, after checking that the SQL statement gives the same ones; fails if it does not."""
    rows, by_sql = over_population(zips, bound), over_population_sql(spark, zips, bound)
    if not rows.exceptAll(by_sql).isEmpty() or not by_sql.exceptAll(rows).isEmpty():
        raise ValueError("the filter and the SQL statement give different rows")
    return rows


def _kilometres(a: str, b: str):
    """Great-circle distance of two places with latitude and longitude in radians."""
    half = (F.pow(F.sin((F.col(f"{a}_lat") - F.col(f"{b}_lat")) / 2), 2)
            + F.cos(f"{a}_lat") * F.cos(f"{b}_lat") * F.pow(F.sin((F.col(f"{a}_lon") - F.col(f"{b}_lon")) / 2), 2))
    return F.round(2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(half), F.lit(1.0))), 6)


def nearest_codes(zips: DataFrame, k: int = 5, reach: float = 0.001) -> DataFrame:
    """For each postal code, the k nearest others by great-circle distance, equal ones by their code.

    Places are points on a unit sphere, cut into cubes with edges of `reach`. A code is compared with those in
    its own cube and the 26 around it, which hold all others within reach. Codes that find fewer than k there are tried
    again with four times the reach, until the cubes hold the whole sphere. So crowded areas are settled in small cubes, and
    only remote codes look far. Codes without a valid [longitude, latitude] take no part.
    """
    lon, lat = F.col("loc")[0], F.col("loc")[1]
    places = (zips.where((F.size("loc") == 2) & lon.between(-180, 180) & lat.between(-90, 90))
              .select("zip_id", F.radians(lat).alias("lat"), F.radians(lon).alias("lon"))
              .withColumns({"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}).checkpoint())
    # Of codes at one place, no more than the first k + 1 can be among the nearest of any other.
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("zip_id"))
    others = places.withColumn("nth", first).where(F.col("nth") <= k + 1).select(
        F.col("zip_id").alias("neighbour"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "x", "y", "z").checkpoint()
    best_first = Window.partitionBy("zip_id").orderBy("km", "neighbour")
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    waiting, found = places, None
    while True:
        cubes = {f"c{axis}": F.floor(F.col(axis) / reach) for axis in "xyz"}
        asking = waiting.withColumns(cubes)
        for axis in "xyz":
            asking = asking.withColumn("step", F.explode(steps)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step"))
        near = (asking.select("zip_id", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), "cx", "cy", "cz")
                .join(others.withColumns(cubes).drop("x", "y", "z"), ["cx", "cy", "cz"]).where(F.col("zip_id") != F.col("neighbour"))
                .select("zip_id", "neighbour", _kilometres("a", "b").alias("km"))
                .withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k))
        whole = reach >= 2
        if not whole:  # beyond this distance, nearer codes may lie outside the cubes
            near = near.where(F.col("km") < 2 * EARTH_RADIUS * asin(reach / 2) - 1e-5)
            settled = near.where(F.col("position") == k).select("zip_id")
            near = near.join(settled, "zip_id", "left_semi")
        near = near.select("zip_id", "position", "neighbour", "km").checkpoint()
        found = near if found is None else found.unionByName(near)
        waiting = waiting.join(near.select("zip_id").distinct(), "zip_id", "left_anti").checkpoint()
        if whole or waiting.isEmpty():
            return found
        reach *= 4


def cities_with_many(zips: DataFrame, bound: int = 100) -> DataFrame:
    """City names (exactly as written, any state) with more than `bound` zip rows."""
    return (zips.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > F.lit(bound)).select("city"))


def population_of_state(zips: DataFrame, state: str = "WI") -> DataFrame:
    """One row: the summed population of one state (NULL if none)."""
    return zips.where(F.col("state") == F.lit(state)).agg(F.sum("pop").alias("POBLACION"))


def most_populous_states(zips: DataFrame, k: int = 5) -> DataFrame:
    """Names of the k states with the largest total population."""
    totals = zips.groupBy("state").agg(F.sum("pop").alias("total"))
    return top_k(totals, [F.desc_nulls_last("total"), F.asc_nulls_last("state")], k).select("state")


def read_zip_json(spark: SparkSession, path: str) -> DataFrame:
    """Zip records from JSON lines with an inferred schema, in a fixed column order."""
    raw = scan_json(spark, path)
    return raw.select(
        F.col("_id").cast("string").alias("_id"),
        F.col("city").cast("string").alias("city"),
        F.col("loc").cast("array<double>").alias("loc"),
        F.col("pop").cast("bigint").alias("pop"),
        F.col("state").cast("string").alias("state"),
    )


# --- jobs over a data folder -----------------------------------------------

def zips_over_population(spark: SparkSession, data_dir: str, bound: int = 10000) -> DataFrame:
    """Rows above the bound, answered by a filter and by SQL."""
    return over_population_both_ways(spark, read_table(spark, data_dir, ZIPS_TABLE), bound)


def nearest_postal_codes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return nearest_codes(read_table(spark, data_dir, ZIPS_TABLE), k)


def cities_with_many_zips(spark: SparkSession, data_dir: str, bound: int = 100) -> DataFrame:
    return cities_with_many(read_table(spark, data_dir, ZIPS_TABLE), bound)


def state_population(spark: SparkSession, data_dir: str, state: str = "WI") -> DataFrame:
    return population_of_state(read_table(spark, data_dir, ZIPS_TABLE), state)


def top_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return most_populous_states(read_table(spark, data_dir, ZIPS_TABLE), k)


def zips_scan_json(spark: SparkSession, path: str) -> DataFrame:
    return read_zip_json(spark, path)


# --- the same results stated in SQL (DuckDB dialect), over the `zips` table ---------------------------

ZIPS_JSON_SQL = "SELECT zip_id AS _id, city, loc, pop, state FROM zips"

OVER_POPULATION_SQL = "SELECT * FROM zips WHERE pop > 10000"

CITIES_WITH_MANY_SQL = "SELECT city FROM zips GROUP BY city HAVING count(*) > 100"

STATE_POPULATION_SQL = "SELECT CAST(sum(pop) AS BIGINT) AS POBLACION FROM zips WHERE state = 'WI'"

TOP_STATES_SQL = """
SELECT state FROM zips GROUP BY state ORDER BY sum(pop) DESC NULLS LAST, state ASC NULLS LAST LIMIT 5"""
