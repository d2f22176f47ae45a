"""Tests for the toxicity classifier. All abusive text is synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tidemark.llm.corpus import read_corpus
from tidemark.llm.logistic import Design, fit_logistic
from tidemark.llm.queries import toxicity_report
from tidemark.llm.toxicity import (
    CATEGORIES,
    predict_out_of_fold,
    score_toxicity,
    train_classifier_chain,
    build_training_sample,
)
from tidemark.operators.relational import union_all


@pytest.fixture(scope="module")
def labelled(spark):
    markers = ["", "", "", "Idiot!", "scum", "blorpish"]
    rows = [
        (doc_id, f"{random_text(doc_id, 20)} {markers[doc_id % 6]}")
        for doc_id in range(240)
    ]
    labels = [(doc_id, None, int(doc_id % 6 > 2)) for doc_id in range(240)]
    labels += [
        labels[3],
        (9_000, None, 0),
        (9_001, None, None),
        (None, None, 1),
        (77_777, None, 1),
    ]
    return documents(spark, rows + edge_case_rows()), with_conflicting_columns(
        table(spark, "labels", labels)
    )


def test_chain_predicts_categories_sequentially_and_is_robust_to_padding(
    spark, labelled
):
    chain = train_classifier_chain(build_training_sample(*labelled))
    assert np.diff([len(model.weights) for model in chain.links.values()]).tolist() == [
        1
    ] * (len(CATEGORIES) - 1)
    rows = [
        (1, "you IDIOT"),
        (2, f"{random_text(999, 30_000, 'qxz')} scum"),
        (3, "so blorpish"),
        (4, "fine"),
    ]
    scores = score_toxicity(
        documents(spark, rows + edge_case_rows()[:6] + edge_case_rows()[7:]), chain
    ).collect()
    assert len(scores) == len(rows) + len(edge_case_rows()) - 1
    categories_by_doc = {
        row.doc_id: [name for name in CATEGORIES if row[f"p_{name}"] > 0.5]
        for row in scores
        if row.is_toxic
    }
    assert categories_by_doc == {
        1: ["insult", "toxic"],
        2: ["contempt", "toxic"],
        3: ["veiled", "toxic"],
    }


def test_out_of_fold_predictions_do_not_leak_labels():
    row_indices = np.arange(200)
    design = Design(row_indices, row_indices, 200, np.zeros((200, 0)))
    target = (row_indices % 4 == 0).astype(int)
    assert (fit_logistic(design, target, 0.01).predict(design)[target == 1] > 0.8).all()
    assert (predict_out_of_fold(design, target, row_indices % 3, 0.01) < 0.3).all()


def test_uses_upstream_probability_as_feature():
    upstream_probs = np.linspace(0, 1, 100)
    empty_indices = np.zeros(0, np.int64)
    design = Design(empty_indices, empty_indices, 0, upstream_probs[:, None])
    assert (
        (fit_logistic(design, upstream_probs > 0.5, 0.5).predict(design) > 0.5)
        == (upstream_probs > 0.5)
    ).mean() > 0.95


def test_training_sample_respects_max_rows(labelled):
    assert 45 <= build_training_sample(*labelled, max_rows=50).count() <= 50


def test_empty_tables(spark):
    chain = train_classifier_chain(
        build_training_sample(documents(spark, []), table(spark, "labels", []))
    )
    assert [
        row.is_toxic
        for row in score_toxicity(documents(spark, [(1, "idiot")]), chain).collect()
    ] == [False]
    assert not score_toxicity(documents(spark, []), chain).collect()


def test_held_out_precision_and_recall(spark, data_root):
    docs_df, labels_df = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )

    def score_held_out_fold(in_fold: Column) -> DataFrame:
        chain = train_classifier_chain(
            build_training_sample(docs_df, labels_df.where(~in_fold))
        )
        return score_toxicity(docs_df.where(in_fold), chain).join(labels_df, "doc_id")

    scored_df = union_all(
        score_held_out_fold(F.col("doc_id") % 3 == fold) for fold in range(3)
    )
    n_true_positives, n_flagged, n_toxic = scored_df.selectExpr(
        "sum(int(is_toxic) * toxic)", "count_if(is_toxic)", "sum(toxic)"
    ).first()
    assert n_true_positives / n_flagged > 0.9 and n_true_positives / n_toxic > 0.9


def test_report_scores_every_document(spark, realistic):
    n_rows, toxic_rate = (
        toxicity_report(spark, realistic)
        .selectExpr("count(doc_id)", "avg(int(is_toxic))")
        .first()
    )
    assert (
        n_rows == read_corpus(spark, realistic, "documents").count()
        and 0.05 < toxic_rate < 0.2
    )
