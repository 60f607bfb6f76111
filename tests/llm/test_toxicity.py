"""Tests for toxicity scoring. All insults are made-up words."""

import math
import shutil
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm import jobs, toxic_features
from sluicebox.llm.toxicity import fit_toxicity
from tests.conftest import data_folder
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_test_df,
    generate_text,
    table,
)
from tests.support import rank_auc

LABEL_SCHEMA = "doc_id long, toxic int"


def test_extracts_features_from_obfuscated_insult():
    texts = pa.array(["Well, YOU big gr0bnik!! So grobniiiik", "", "you", "grobnik"])
    features = toxic_features.text_features(
        texts, np.array([1, 1, 1, 0]), pa.array(["grobnik"]), np.log([[1e-9, 3]])
    )
    first_row = dict(zip(toxic_features.FEATURES, features[0]))
    expected = {
        **dict.fromkeys(toxic_features.FEATURES, 0),
        **{"word_density": 2 / 6, "word_weight": 1.5, "word_strong_hits": 2},
        **{"word_strongest": math.log(4 + math.log(3)), "log_words": math.log(7)},
        **{
            "second_person_rate": 1 / 6,
            "second_person_proximity": 0.75 / 2 + 0.75 / 4,
            "obfuscation_rate": 2 / 6,
        },
        **{"capital_rate": 5 / 37, "punctuation_rate": 2 / 37},
    }
    assert first_row == pytest.approx(expected)
    assert not features[1].any() and not features[3, :8].any()


def test_lexicon_matches_reference_and_keeps_long_terms(spark):
    long_term = "grobnik" * 9
    near_miss = "grobnik" * 9 + "s"
    rows = [
        (
            generate_text(i, 25) + f" {near_miss if i % 4 else long_term}",
            int(i % 4 == 0),
            i % 5,
        )
        for i in range(60)
    ]
    lexicon = toxic_features.fit_lexicon(
        make_test_df(spark, rows, "text string, toxic int, fold long")
    )

    base_rate = 16 / 62
    log_odds = defaultdict(lambda: np.full(6, math.log(1e-3)))
    for text, toxic, fold in rows:
        words = {word.strip(".").lower() for word in text.split()}
        for term in words | {word[:5] + " " for word in words}:
            log_odds[term] += (np.arange(6) != fold) * math.log(
                0.95 / base_rate if toxic else 0.05 / (1 - base_rate)
            )
    expected = {
        term[:40]: odds for term, odds in sorted(log_odds.items()) if odds.max() > -3
    }
    assert [term[:40] for term in lexicon.terms] == list(expected) and long_term[
        :40
    ] in expected
    assert lexicon.log_odds == pytest.approx(
        np.array(list(expected.values())), abs=1e-5
    )
    texts = pa.array([long_term, near_miss])
    terms = pa.array(lexicon.terms)
    assert toxic_features.text_features(texts, np.full(2, 5), terms, lexicon.log_odds)[
        :, 0
    ].tolist() == [1, 0]


def test_scores_are_calibrated_with_few_labels_and_held_out_labels_do_not_leak(
    spark, small_dir, tmp_path
):
    scores = jobs.toxicity_scores(spark, small_dir).toPandas()
    assert (
        len(scores) == 1000
        and scores.score.between(0, 1).all()
        and scores.predicted.eq(scores.score >= 0.5).all()
    )
    held_out = scores[scores.held_out].merge(table(small_dir, "labels"))
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.04
    assert scores.held_out.eq(
        scores.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0)
    ).all()

    labels = table(small_dir, "labels")
    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    rescored = (
        jobs.toxicity_scores(spark, str(tmp_path)).toPandas().merge(scores, on="doc_id")
    )
    assert rescored.score_x.to_numpy() == pytest.approx(rescored.score_y.to_numpy())


def test_held_out_scores_meet_auc_and_brier_thresholds(spark):
    """Use sf0.1: smaller datasets hold out only six toxic documents and have too few labels to learn each language's insults."""
    data_dir = str(data_folder("sf0.1"))
    held_out = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(table(data_dir, "labels"))
    )
    assert rank_auc(held_out.toxic, held_out.score) > 0.98
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.02


def test_handles_edge_case_documents_and_labels(spark):
    rows = [(i, generate_text(i, 40) + " grobnik" * (i % 4 == 0)) for i in range(160)]
    labels = [(i, int(i % 4 == 0)) for i in range(150)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (1001, 0),
        (1008, 0),
        (999, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(
        docs,
        make_test_df(spark, labels, LABEL_SCHEMA),
        known_words=["Snarfle"],
        n_trees=2,
    )
    assert model.calibration is not None
    scored = model.score(
        docs.union(documents(spark, [(2000, generate_text(1, 40) + " sn4rfle")]))
    ).collect()
    assert len(scored) == len(rows) + len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == {*range(0, 160, 4), 2000}


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1002, 1)], 1.0)])
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, EDGE_CASE_DOCUMENTS[:4])
    model = fit_toxicity(docs, make_test_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [score] * 4
    assert model.score(documents(spark, [])).isEmpty()
