"""End-to-end runs: explore, split, train, store, reload, evaluate and recommend; model refresh.

Side results (the exploratory reports and the example user's recommendations) are written
as Parquet tables in the run's work folder, so each is computed once and can be inspected
afterwards; the job returns the evaluation row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, session
from marquee.models import als, store
from marquee.operators import analytics as A
from marquee.operators import records as rec
from marquee.operators import scoring as S
from marquee.operators.ordering import one_row_side_by_side, with_position
from marquee.operators.recommend import list_drift, recommend_for_all_users, recommend_for_users
from marquee.plans.models import factor_model, model_home
from marquee.sources import tables as tbl


def exploratory_reports(ratings: DataFrame, movies: DataFrame, user_id: int = schemas.EXAMPLE_USER,
                        above: float = schemas.LIKED_ABOVE) -> dict[str, DataFrame]:
    """The four exploratory reports: summary, audience report, ten most active users, favourites."""
    return {
        "summary": A.dataset_summary(ratings, movies),
        "audience": A.movie_rating_report(ratings, movies),
        "most_active": A.most_active_users(ratings, 10),
        "favorites": A.user_favorites(ratings, movies, user_id, above),
    }


def report_order(name: str) -> list:
    """The columns by which the exploratory report ``name`` is read."""
    return {"summary": ["numRatings"], "audience": list(A.audience_order()),
            "most_active": [F.desc("cnt"), "userId"],
            "favorites": [F.desc("rating"), "movieId", "title"]}[name]


def as_sections(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one frame of ``section, position, record``.

    ``position`` counts from 1 in each report's own order; ``record`` is the row as JSON text.
    """
    sections = [with_position(df, report_order(name)).select(
        F.lit(name).alias("section"), "position", F.to_json(F.struct(*df.columns)).alias("record"))
        for name, df in reports.items()]
    return reduce(DataFrame.unionByName, sections)


def exploratory_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary, audience report, most active users and the example user's favourites, as sections.

    ``python -m marquee exploratory_report <tables folder>`` prints it.
    """
    ratings = rec.ratings_from_store(tbl.stored_ratings(spark, root))
    return as_sections(exploratory_reports(ratings, tbl.movie_catalog(spark, root)))


def train_evaluate(spark: SparkSession, ratings: DataFrame, movies: DataFrame, work: str, model_path: str,
                   preset: str = "standard", user_id: int = schemas.EXAMPLE_USER) -> DataFrame:
    """Explore, split, fit ``preset``, store and reload the model, evaluate it and recommend.

    ``ratings`` are canonical ratings (non-finite ones are dropped here); they are read and split
    once, into a table in ``work`` that all later steps read. Returns one row:
    ``train_rows, test_rows, scored_rows, rmse, baseline_rmse``; ``scored_rows`` are test
    rows whose user and movie were both trained, and the baseline predicts the mean
    training rating.
    """
    S.split_ratings(ratings.where(S.finite_rating())).write.parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    finite = split.drop("is_train")
    for name, df in exploratory_reports(finite, movies, user_id).items():
        df.write.parquet(f"{work}/reports/{name}")
    train, test = (split.where(side).drop("is_train") for side in ("is_train", "NOT is_train"))
    fitted = als.train(rec.training_triples(train), preset)
    folder = store.save_model(fitted, model_path)
    model = store.load_version(spark, folder)
    wanted = spark.range(1).select(F.lit(user_id).alias("userId"))
    recommend_for_users(model, wanted, 5).write.parquet(f"{work}/recommendations")
    sizes = split.agg(F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows"))
    quality = S.holdout_evaluation(model, train, test)
    return one_row_side_by_side(sizes, quality).select(
        "train_rows", "test_rows", "scored_rows", "rmse", "baseline_rmse")


def train_evaluate_from_store(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end run over the stored ratings and stored movies tables."""
    work = session.work_dir(spark, "train_evaluate_from_store")
    ratings = rec.ratings_from_store(tbl.stored_ratings(spark, root))
    movies = rec.movies_from_store(tbl.stored_movies(spark, root))
    return train_evaluate(spark, ratings, movies, work, f"{model_home(spark)}/standard")


def train_evaluate_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end run over the raw ratings and movies CSV lines.

    The lines are parsed once and written as a table in the work folder, so the reports, the
    fit and the evaluation read typed columns instead of re-parsing text.
    """
    work = session.work_dir(spark, "train_evaluate_from_files")
    rec.parse_rating_lines(tbl.rating_lines(spark, root)).write.parquet(f"{work}/ratings")
    rec.parse_movie_lines(tbl.movie_lines(spark, root)).write.parquet(f"{work}/movies")
    ratings, movies = spark.read.parquet(f"{work}/ratings"), spark.read.parquet(f"{work}/movies")
    return train_evaluate(spark, ratings, movies, work, f"{model_home(spark)}/standard")


def refresh_model(spark: SparkSession, ratings: DataFrame, path: str, preset: str = "full") -> DataFrame:
    """Retrain on all finite ``ratings`` and publish the result as the newest version at ``path``.

    Readers holding the previous version keep using it (versions are immutable folders); the
    new version becomes visible to ``store.load_model`` only once it is completely written. If another
    refresh has published a newer one meanwhile, ``current_version`` is that one.
    Returns one row: ``previous_version, current_version, rank, users, movies``.
    """
    previous = store.latest_version(spark, path)
    fitted = als.train(rec.training_triples(ratings), preset)
    store.save_model(fitted, path)
    current = store.latest_version(spark, path)
    model = store.load_version(spark, current)
    counts = one_row_side_by_side(model.users.agg(F.count(F.lit(1)).alias("users")),
                                  model.movies.agg(F.count(F.lit(1)).alias("movies")))
    return counts.select(F.lit(previous).cast("string").alias("previous_version"),
                         F.lit(current).alias("current_version"), F.lit(model.rank).alias("rank"),
                         "users", "movies")


def refresh_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the serving model from all stored ratings and switch readers to it."""
    ratings = rec.ratings_from_store(tbl.stored_ratings(spark, root))
    return refresh_model(spark, ratings, f"{model_home(spark)}/serving")


def recommendation_drift(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """How much top-5 lists would change if the stored model were replaced by a fresh fit.

    The candidate is the quick preset fitted on every finite stored rating; both models rank
    all their movies for every user they share. Run before switching readers to a retrained
    version (``refresh_model``) to see how many users would get different recommendations.
    """
    current = factor_model(spark, root)
    ratings = rec.ratings_from_store(tbl.stored_ratings(spark, root))
    candidate = store.load_version(
        spark, store.save_model(als.train(rec.training_triples(ratings), "quick"),
                                f"{session.work_dir(spark, 'recommendation_drift')}/candidate"))
    return list_drift(recommend_for_all_users(current, k), recommend_for_all_users(candidate, k), k)
