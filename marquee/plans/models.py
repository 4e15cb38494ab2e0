"""Model jobs: the seeded split, scoring and error with a stored factor model, and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.models import als, selection, store
from marquee.models.factors import FactorModel, from_tables
from marquee.operators import records as rec
from marquee.operators import scoring as S
from marquee.sources import tables as tbl
from marquee.sources import versions


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return rec.ratings_from_store(tbl.stored_ratings(spark, root))


def factor_model(spark: SparkSession, root: str) -> FactorModel:
    """The saved rank-10 model kept as the ``user_factors`` and ``movie_factors`` tables."""
    return from_tables(tbl.read_table(spark, root, "user_factors"), tbl.read_table(spark, root, "movie_factors"))


def model_home(spark: SparkSession) -> str:
    """Where trained models are versioned: ``marquee.model.path`` or a folder under the checkpoint root."""
    return spark.conf.get("marquee.model.path", None) or f"{session.checkpoint_root(spark)}/marquee/models"


# Check SQL (DuckDB). The split keeps a row for training when the md5 prefix of
# '12345:<userId>:<movieId>' is below cccccccd.
_TRAIN = "substr(md5('12345:' || user_id || ':' || movie_id), 1, 8) < 'cccccccd'"
_FINITE = "isfinite(rating)"

SPLIT_RATINGS_SQL = f"""
SELECT user_id AS userId, movie_id AS movieId, rating, timestamp, {_TRAIN} AS is_train FROM stored_ratings
"""


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rating with ``is_train`` from the seeded hash split."""
    return S.split_ratings(ratings(spark, root))


SPLIT_SIZES_SQL = f"""
SELECT count(*) FILTER (WHERE {_TRAIN}) AS train_rows, count(*) FILTER (WHERE NOT {_TRAIN}) AS test_rows
FROM stored_ratings
"""


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the two sides of the seeded split."""
    return S.split_sizes(ratings(spark, root))


_DOT = "list_dot_product(u.features, m.features)::FLOAT"

PREDICT_RATINGS_SQL = f"""
SELECT r.user_id AS userId, r.movie_id AS movieId, r.rating, r.timestamp,
       CASE WHEN u.id IS NULL OR m.id IS NULL THEN 'NaN'::FLOAT ELSE {_DOT} END AS prediction
FROM stored_ratings r LEFT JOIN user_factors u ON u.id = r.user_id LEFT JOIN movie_factors m ON m.id = r.movie_id
"""


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rating scored by the saved model; unknown users or movies score NaN."""
    return S.predict(ratings(spark, root), factor_model(spark, root), cold_start="nan")


PREDICT_KNOWN_PAIRS_SQL = f"""
SELECT r.user_id AS userId, r.movie_id AS movieId, r.rating, r.timestamp, {_DOT} AS prediction
FROM stored_ratings r JOIN user_factors u ON u.id = r.user_id JOIN movie_factors m ON m.id = r.movie_id
"""


def predict_known_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings the saved model can score, with the prediction."""
    return S.predict(ratings(spark, root), factor_model(spark, root), cold_start="drop")


PAIR_PREDICTIONS_SQL = f"""
SELECT r.user_id AS userId, r.movie_id AS movieId, r.rating, {_DOT} AS prediction
FROM stored_ratings r JOIN user_factors u ON u.id = r.user_id JOIN movie_factors m ON m.id = r.movie_id
WHERE NOT ({_TRAIN.replace('user_id', 'r.user_id').replace('movie_id', 'r.movie_id')}) AND isfinite(r.rating)
"""


def pair_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ratings paired with the saved model's prediction, each rating row once."""
    return S.pair_predictions(S.test_side(ratings(spark, root)), factor_model(spark, root))


HOLDOUT_RMSE_SQL = f"""
SELECT count(*) AS rows, sqrt(avg(power(prediction::DOUBLE - rating, 2))) AS rmse FROM ({PAIR_PREDICTIONS_SQL})
"""


def holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of the saved model on the held-out side."""
    return S.rmse(S.pair_predictions(S.test_side(ratings(spark, root)), factor_model(spark, root)))


MODEL_RMSE_SQL = f"""
SELECT count(*) AS rows, sqrt(avg(power({_DOT}::DOUBLE - r.rating, 2))) AS rmse
FROM stored_ratings r JOIN user_factors u ON u.id = r.user_id JOIN movie_factors m ON m.id = r.movie_id
WHERE isfinite(r.rating)
"""


def model_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of the saved model over every stored rating it can score."""
    return S.rmse(S.pair_predictions(ratings(spark, root), factor_model(spark, root)))


COLD_START_REPORT_SQL = f"""
SELECT count(*) AS test_rows, count(*) FILTER (WHERE u.id IS NULL) AS cold_user_rows,
       count(*) FILTER (WHERE m.id IS NULL) AS cold_movie_rows,
       count(*) FILTER (WHERE u.id IS NOT NULL AND m.id IS NOT NULL) AS scored_rows
FROM stored_ratings r LEFT JOIN user_factors u ON u.id = r.user_id LEFT JOIN movie_factors m ON m.id = r.movie_id
WHERE NOT ({_TRAIN.replace('user_id', 'r.user_id').replace('movie_id', 'r.movie_id')})
"""


def cold_start_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows the saved model cannot score, by unknown user and unknown movie."""
    return S.cold_start_report(S.test_side(ratings(spark, root)), factor_model(spark, root))


def train_and_store(spark: SparkSession, triples: DataFrame, preset: str, path: str) -> FactorModel:
    """Fit ``preset``, then store it as the newest version under ``path`` and reload it."""
    model = als.train(triples, preset)
    folder = store.save_model(model, path)
    return store.load_version(spark, folder)


def _train_side_triples(spark: SparkSession, root: str) -> DataFrame:
    return rec.training_triples(S.train_side(ratings(spark, root)))


def train_quick(spark: SparkSession, root: str) -> DataFrame:
    """Fit the quick preset on the training side and store it; returns its factors."""
    model = train_and_store(spark, _train_side_triples(spark, root), "quick", f"{model_home(spark)}/quick")
    return model.factor_rows()


def train_standard(spark: SparkSession, root: str) -> DataFrame:
    """Fit the standard preset on the training side and store it; returns its factors."""
    model = train_and_store(spark, _train_side_triples(spark, root), "standard", f"{model_home(spark)}/standard")
    return model.factor_rows()


def train_full_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the full preset on every finite stored rating, no holdout, and store it as a new version."""
    triples = rec.training_triples(ratings(spark, root))
    model = train_and_store(spark, triples, "full", f"{model_home(spark)}/full")
    return model.factor_rows()


def compare_training_presets(spark: SparkSession, root: str) -> DataFrame:
    """Quick, standard and full presets fitted on one training side, each with its holdout error."""
    rows = ratings(spark, root)
    train, test = S.train_side(rows), S.test_side(rows)
    triples = rec.training_triples(train)
    results = []
    for preset in ("quick", "standard", "full"):
        params = als.PRESETS[preset]
        model = als.train(triples, preset)
        result = S.holdout_evaluation(model, train, test).select(
            F.lit(preset).alias("preset"), F.lit(params["rank"]).alias("rank"),
            F.lit(params["maxIter"]).alias("iterations"), "scored_rows", "rmse", "baseline_rmse")
        results.append(result.checkpoint(eager=True))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def cross_validate_model(spark: SparkSession, root: str) -> DataFrame:
    """The errors of all settings over three folds; the best one is fitted on all ratings and stored."""
    rows = ratings(spark, root)
    found = selection.cross_validate(rows)
    best = found.where("best").first()
    model = als.train(rec.training_triples(rows), "full", rank=best["rank"], regParam=best["regularisation"])
    store.save_model(model, f"{model_home(spark)}/selected")
    return found


MODEL_VERSIONS_SQL = """
WITH u AS (SELECT version, count(*) AS users FROM saved_user_factors GROUP BY version),
m AS (SELECT version, count(*) AS movies FROM saved_movie_factors GROUP BY version)
SELECT version, s.rank, coalesce(users, 0) AS users, coalesce(movies, 0) AS movies, s.created_at,
       s.completed_at IS NOT NULL AS complete,
       coalesce(version = (SELECT max(version) FROM saved_models WHERE completed_at IS NOT NULL), false) AS current
FROM (SELECT version FROM saved_models UNION SELECT version FROM u UNION SELECT version FROM m) v
LEFT JOIN saved_models s USING (version) LEFT JOIN u USING (version) LEFT JOIN m USING (version)
"""


def model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version in the model store, with its size and whether readers will load it."""
    return store.version_report(*[tbl.read_table(spark, root, name) for name in (
        "saved_models", "saved_user_factors", "saved_movie_factors")])


CLEAN_MODEL_STORE_SQL = f"""
WITH kept AS (SELECT version FROM saved_models WHERE completed_at IS NOT NULL ORDER BY version DESC LIMIT 2)
SELECT version, coalesce(version NOT IN (FROM kept) AND version < (SELECT max(version) FROM kept), false) AS removed,
       users + movies AS factor_rows FROM ({MODEL_VERSIONS_SQL})
"""


def clean_model_store(spark: SparkSession, root: str) -> DataFrame:
    """Remove the versions that no reader will load from the tables of the model store.

    Each table is replaced as a whole, so the other versions can be read all the time.
    """
    names = ("saved_models", "saved_user_factors", "saved_movie_factors")
    tables = [tbl.read_table(spark, root, name) for name in names]
    report = store.outdated_versions(*tables).checkpoint()
    removed = F.broadcast(report.where("removed").select("version"))  # one row per version
    for name, table in zip(names, tables):
        versions.replace(table.join(removed, "version", "left_anti"), session.table_path(spark, name))
    return report
