from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tidemark.llm.corpus import read_corpus
from tidemark.llm.language import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
    train_language_model,
)
from tidemark.llm.queries import language_report

# Two synthetic languages that differ only in alphabet, and an ambiguous word that is equally frequent in both.
GERMAN = random_text(1, 300, "bcde")
FRENCH = random_text(1, 300, "wxyz")
EITHER = "mmm"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, GERMAN, "de"), (2, FRENCH, "fr"), (3, EITHER, "de"), (4, EITHER, "fr")]
    rows += [(5, "qqq", None), (6, None, "de")]
    return train_language_model(documents(spark, rows))


def identify_page_languages(spark, model, pages: list[tuple]) -> dict:
    evidence = extract_page_evidence(
        with_conflicting_columns(table(spark, "pages", pages))
    )
    return {
        row.page_id: row
        for row in identify_languages(evidence, ["page_id"], model).collect()
    }


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    pages = [
        (
            1,
            None,
            f'<HTML class="a" lang="fr-CA"><p>{EITHER}</p><script>{GERMAN}</script><!-- {GERMAN}',
        ),
        (2, "https://user@Example.FR.:80/de", EITHER),
        (3, "https://one.example.at/", f"<html lang=fr>{EITHER}"),
        (4, "https://other.fr/", f"<html lang='fr'>{GERMAN}"),
        (5, "not an address", FRENCH),
        (6, None, "<html lang=sv>" + random_text(1, 50, "ghijk")),
        (7, None, None),
    ]
    predictions = identify_page_languages(spark, model, pages)
    assert [predictions[page_id].language for page_id in range(1, 8)] == [
        "fr",
        "fr",
        "fr",
        "de",
        "fr",
        "und",
        "und",
    ]
    assert [page_id for page_id in range(1, 8) if not predictions[page_id].kept] == [
        6,
        7,
    ]


def test_learns_and_keeps_rare_languages_across_multiple_blocks(spark):
    # 140 synthetic languages. The first twelve are the rarest.
    texts = {f"l{i:03d}": random_text(i, 80) for i in range(140)}
    rows = [
        (doc_id, texts[lang], lang)
        for doc_id, lang in enumerate([*texts, *[*texts][12:]])
    ]
    docs = documents(spark, [*rows, (-1, None), (-2, "123")]).coalesce(2)
    model = train_language_model(docs)
    assert model.languages == [*texts]
    predictions = identify_languages(extract_document_evidence(docs), ["doc_id"], model)
    expected = [(doc_id, lang, True) for doc_id, _, lang in rows] + [
        (-1, "und", False),
        (-2, "und", False),
    ]
    assert row_multiset(predictions, "doc_id", "language", "kept") == Counter(expected)


def test_host_priors_are_smoothed_toward_domain_priors(
    spark, model, every_busy_key_is_hot
):
    pages = [(page_id, "http://de.example.org/", GERMAN) for page_id in range(100, 160)]
    pages += [
        (page_id, "http://fr.example.com/", FRENCH) for page_id in range(200, 230)
    ]
    pages += [
        (1, "http://fr.example.com/x", EITHER),
        (2, "http://new.example.com", EITHER),
    ]
    pages += [(3, "http://a.test", EITHER)]
    predictions = identify_page_languages(spark, model, pages)
    assert [predictions[page_id].language for page_id in (1, 2, 3)] == [
        "fr",
        "fr",
        "de",
    ]
    assert predictions[1].confidence > predictions[2].confidence

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum()

    baseline_confidence = identify_page_languages(spark, model, [(1, None, EITHER)])[
        1
    ].confidence
    candidate_votes = [
        np.array([p, p, 1 - 2 * p]) for p in np.linspace(0.3, 0.5, 20_001)
    ]
    vote = min(
        candidate_votes,
        key=lambda candidate: abs(
            normalize((1 + candidate) * candidate)[0] - baseline_confidence
        ),
    )
    corpus_prior = normalize(np.array([60, 30, 0]) + 3 * vote + 1)
    domain_prior = normalize(np.array([0, 30, 0]) + vote + 10 * corpus_prior)
    assert predictions[2].confidence == pytest.approx(
        normalize(domain_prior * vote)[1], abs=1e-3
    )


def test_filter_handles_edge_cases_and_preserves_valid_rows(spark, model):
    valid_rows = [
        (1, GERMAN * 200),
        (2, FRENCH.upper()),
        (2, FRENCH.upper()),
        (None, GERMAN),
    ]
    docs = documents(spark, [*valid_rows, (1, "12 ### 34"), *edge_case_rows()])
    filtered = filter_by_language(docs, model)
    assert filtered.columns == docs.columns and row_multiset(
        filtered, "doc_id", "text"
    ) == Counter(valid_rows)
    assert row_multiset(filter_by_language(docs, model, wanted=["fr"]), "doc_id") == {
        (2,): 2
    }


def test_empty_tables(spark, model):
    assert filter_by_language(documents(spark, []), model).isEmpty()
    untrained_model = train_language_model(documents(spark, []))
    evidence = extract_document_evidence(documents(spark, [(1, GERMAN)]))
    assert row_multiset(identify_languages(evidence, ["doc_id"], untrained_model)) == {
        (1, "und", 1.0, False): 1
    }


def test_held_out_accuracy(spark, realistic):
    docs = read_corpus(spark, realistic, "documents")
    trained_model = train_language_model(docs.where("doc_id % 2 = 0"), 40)
    held_out = docs.where("doc_id % 2 = 1")
    predictions = identify_languages(
        extract_document_evidence(held_out), ["doc_id"], trained_model
    ).join(held_out, "doc_id")
    accuracy, retention_rate = predictions.agg(
        F.expr("avg(int(language = lang))"), F.expr("avg(int(kept))")
    ).first()
    assert accuracy > 0.98 and retention_rate > 0.99


def test_report_includes_every_document_and_page(spark, realistic):
    stats = (
        language_report(spark, realistic)
        .selectExpr("count(doc_id)", "count(page_id)", "avg(int(kept))")
        .first()
    )
    assert stats[:2] == tuple(
        read_corpus(spark, realistic, name).count() for name in ("documents", "pages")
    )
    assert stats[2] > 0.99
