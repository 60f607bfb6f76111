import json
import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from sluicebox.plans import image_models, music, serving
from sluicebox.sources.outputs import OutputFolder
from tests.support import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def test_stored_models_reproduce_scores_in_separate_process(
    spark, tiny_dir, small_dir, store, tmp_path
):
    scores_df = serving.verified_store(spark, tiny_dir, store.root)
    plays_df = music.predicted_plays(spark, tiny_dir)
    digits_df = image_models.digit_scoring(spark, tiny_dir).selectExpr(
        "file_path", "false", "array_max(probabilities)"
    )
    expected_df = plays_df.selectExpr(
        "user_id || ':' || artist_id", "split = 'test'", "predicted_plays"
    ).union(digits_df)
    assert_same_rows(
        scores_df.filter("model != 'trees'").drop("model", "fitted_score").collect(),
        expected_df.collect(),
    )
    assert (
        0.3
        < scores_df.filter("model = 'trees'").selectExpr("avg(int(is_test))").first()[0]
        < 0.36
    )

    job_args = [
        "serving.score_with_stored",
        tiny_dir,
        "--set",
        f"store_dir={store.root}",
        "--output",
        str(tmp_path / "out"),
    ]
    subprocess.run(
        [sys.executable, "-m", "sluicebox", *job_args],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    rescored_df = spark.read.parquet(
        OutputFolder(spark, str(tmp_path / "out")).latest("result")
    )
    assert_same_rows(
        rescored_df.collect(),
        scores_df.select("model", "subject", "fitted_score").collect(),
    )
    unseen_df = serving.score_with_stored(spark, small_dir, store.root)
    assert (
        unseen_df.filter("stored_score BETWEEN 0 AND 1e9").count()
        == unseen_df.count()
        > 5 * scores_df.count()
    )
