"""Ranks worked out by ranges of values against plain sorting, on rows made up for the test."""

import random

from pyspark.sql import functions as F
from stagelens.plans import measures, profile, reports


def entries():
    rng = random.Random(5)
    values = [None, None, 0.0, -0.5, 7.0, 7.0, 7.01, 120.0, 1e9, *(round(rng.gauss(90, 30), 1) for _ in range(300))]
    names = ["Ab", "Ac", "B", "Älv", "", "Bx"]
    return [(rng.choice("xy"), f"s{n:03}", rng.choice(names), v) for n, v in enumerate(values * 2)]


def test_station_rankings_with_many_ties(spark):
    stations = spark.range(5000).selectExpr(
        "concat('s', id) AS station_id", "concat('n', id % 50) AS station_name", "'2022-23' AS season", "CAST(10 + id % 400 AS DOUBLE) AS pm25_ugm3"
    )
    ranked = measures.station_dense_rank(stations)
    assert ranked.agg(F.max("pm25_rank")).first()[0] == 400
    season = {r["station_id"]: r["rank_dirtiest"] for r in reports.station_rankings(stations).collect()}
    assert season["s399"] == 1 and season["s398"] == 13  # twelve stations share the highest mean
    stats = stations.selectExpr("station_id", "station_name", *[f"pm25_ugm3 AS {c}" for _, c, _ in profile.LEADERBOARDS[1:]])
    boards = profile.station_leaderboards(stats).groupBy("board").agg(F.max("position").alias("n"), F.count_distinct("position").alias("k")).collect()
    assert len(boards) == 5 and all(r["n"] == r["k"] == 5000 for r in boards)
