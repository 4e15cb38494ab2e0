"""Choosing a model by cross-validation, the model store's report and repairs of stored tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marquee import session
from marquee.plans import models as M
from marquee.plans import records as R
from marquee.plans import reports as P
from marquee.sources import versions
from tests.conftest import DATA_DIR
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(M.model_versions, M.MODEL_VERSIONS_SQL),
                                     (M.clean_model_store, M.CLEAN_MODEL_STORE_SQL),
                                     (P.rater_retention, P.RATER_RETENTION_SQL)])
def test_job_matches_sql(spark, scale, job, sql):
    root = f"{DATA_DIR}/{scale}"
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_loads_are_removed_once(spark, scale, capsys):
    root = f"{DATA_DIR}/{scale}"
    repaired = R.remove_repeated_loads(spark, root)
    assert_same(repaired, root, R.REMOVE_REPEATED_LOADS_SQL)
    stored = spark.read.parquet(f"{root}/stored_ratings.parquet").count()
    assert f"removed {stored - repaired.count()} repeated ratings" in capsys.readouterr().out
    path = session.work_dir(spark, "repaired")
    versions.replace(repaired, path)
    again, removed = R.replace_without_repeats(versions.read(spark, path, "id string"), path)
    assert removed == 0 and sorted(rows_of(again), key=repr) == sorted(rows_of(repaired), key=repr)
