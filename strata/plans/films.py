"""Film-score statistics: tidy the raw film table, profile its gaps and genres, and test
and model how IMDb scores relate to genre, decade and critic scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.inference import interaction_ols, simple_ols, trend_bands, welch_t_test
from strata.operators.profile import exclusive_counts, gaussian_kde, indicator_totals, null_profile
from strata.session import run_dir
from strata.sources.tables import read_table

NULL_TOKENS = ("NA", "")
DROPPED = ("type", "rating", "imdb_bucket")
GENRE_PREFIX = "genres_"
DEFAULT_PAIRS = [("Comedy", "Drama"), ("Comedy", "Romance"), ("Comedy", "Action_Adventure"), ("Action_Adventure", "Drama")]
DECADE_A, DECADE_B = "2010-2019", "1990-1999"


def unify_missing(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """In text columns, the tokens mean null."""
    return df.withColumns(
        {c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c, t in df.dtypes if t == "string"}
    )


def tidy_films(raw: DataFrame) -> DataFrame:
    """Distinct rows, unused columns dropped, complete rows only, critic score on the
    0–10 scale and genre flags named without their prefix."""
    d = unify_missing(raw).distinct().drop(*DROPPED).na.drop(how="any")
    d = d.withColumn("rotten_score", F.col("rotten_score") / 10)
    return d.withColumnsRenamed({c: c[len(GENRE_PREFIX):] for c in d.columns if c.startswith(GENRE_PREFIX)})


def genre_columns(df: DataFrame) -> list:
    fixed = {"film_id", "title", "imdb_score", "rotten_score", "decade", "runtime_min", "votes"}
    return [c for c in df.columns if c not in fixed]


def _tidy(spark: SparkSession, base: str) -> DataFrame:
    return tidy_films(read_table(spark, base, "film_scores"))


def tidy_film_scores_job(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "tidy_films")
    path = f"{out}/films"
    _tidy(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def film_null_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return null_profile(read_table(spark, base, "film_scores"), NULL_TOKENS)


def genre_totals_job(spark: SparkSession, base: str) -> DataFrame:
    films = _tidy(spark, base)
    g = genre_columns(films)
    return indicator_totals(films, g, g, "genre", "films")


def genre_exclusive_counts_job(spark: SparkSession, base: str, pairs=None) -> DataFrame:
    return exclusive_counts(_tidy(spark, base), pairs or DEFAULT_PAIRS, "imdb_score")


def _action_drama(films: DataFrame):
    a = (F.col("Action_Adventure") == 1) & (F.col("Drama") == 0)
    b = (F.col("Drama") == 1) & (F.col("Action_Adventure") == 0)
    return a, b


def genre_score_t_tests_job(spark: SparkSession, base: str) -> DataFrame:
    films = _tidy(spark, base)
    a, b = _action_drama(films)
    side1 = F.when(a, F.lit("a")).when(b, F.lit("b"))
    side2 = F.when(F.col("decade") == DECADE_A, F.lit("a")).when(F.col("decade") == DECADE_B, F.lit("b"))
    t1 = welch_t_test(films, "imdb_score", side1, "action_vs_drama", "two-sided")
    t2 = welch_t_test(films, "imdb_score", side2, "2010s_vs_1990s", "greater")
    return t1.unionByName(t2)


def score_regression_job(spark: SparkSession, base: str) -> DataFrame:
    return simple_ols(_tidy(spark, base), "imdb_score", "rotten_score")


def interaction_regression_job(spark: SparkSession, base: str, cut: float = 5.0) -> DataFrame:
    return interaction_ols(_tidy(spark, base), "imdb_score", "rotten_score", cut)


def trend_bands_job(spark: SparkSession, base: str, cut: float = 5.0) -> DataFrame:
    x = F.col("rotten_score")
    groups = {"all": F.lit(True), "low": x <= cut, "high": x > cut}
    return trend_bands(_tidy(spark, base), "imdb_score", "rotten_score", groups, points=80)


def film_score_density_job(spark: SparkSession, base: str) -> DataFrame:
    films = _tidy(spark, base)
    a, b = _action_drama(films)
    groups = {"action": a, "drama": b, DECADE_B: F.col("decade") == DECADE_B, DECADE_A: F.col("decade") == DECADE_A}
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in groups.items()])
    tagged = films.select(F.explode(F.array_compact(tags)).alias("group"), "imdb_score")
    return gaussian_kde(tagged, ["group"], "imdb_score", points=512, bandwidth="nrd0")
