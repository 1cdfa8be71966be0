"""Test the label model on labellers of known accuracy and the scorer against ground truth."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    count_by_columns,
)
from tillworks.llm.quality import filter_by_quality, score_quality, train_quality_model
from tillworks.llm.queries import read_documents
from tillworks.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model


def test_em_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares[1] == pytest.approx(0.7, abs=0.02)
    majority_preds = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    model_preds = model.posterior(votes) >= 0.5
    assert (model_preds == is_good[:, 0]).mean() > (
        majority_preds == is_good[:, 0]
    ).mean() + 0.03


def test_scorer_matches_ground_truth_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = train_quality_model(
        docs.join(labels_df, "doc_id", "anti"), max_examples=500
    )
    scored_df = score_quality(docs, model).join(labels_df, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
    assert min(model.labeller_accuracies().values()) > 0.5


def test_filter_retains_high_quality_corpus(spark, sample_dir):
    good_labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 1"
    )
    docs = read_documents(spark, sample_dir).join(good_labels_df, "doc_id", "semi")
    filtered_df = filter_by_quality(docs, train_quality_model(docs))
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() > 0.99 * docs.count()
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_handles_edge_cases(spark, rows):
    docs = create_documents_df(spark, rows)
    scored_df = score_quality(docs, train_quality_model(docs, steps=20))
    expected = Counter((i, not (text or "").encode().split(), True) for i, text in rows)
    assert (
        count_by_columns(
            scored_df, "doc_id", F.col("score") == 0, F.col("score").between(0, 1)
        )
        == expected
    )
