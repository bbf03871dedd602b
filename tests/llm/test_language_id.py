import math

import numpy as np
import pyarrow as pa
from pytest import approx

from starsift.llm import language_id, queries
from starsift.sources.tables import local_table, read_table
from tests import plain
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents

PHRASES = {
    "the cat sat on the mat": "en",
    "where is the other one": "en",
    "le chat est sur le tapis": "fr",
    "où est donc passé l'autre": "fr",
}


def test_kernel_counts_shared_ngrams_of_each_length_once():
    def extract_ngrams(text):
        return {
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }

    a = extract_ngrams("banana")
    b = extract_ngrams("ananas")
    spectrum_a, spectrum_b = language_id.compute_ngram_spectra(["Banana", "ananas"])
    assert spectrum_a @ spectrum_b == approx(len(a & b) / math.sqrt(len(a) * len(b)))


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [(n, *phrase) for n, phrase in enumerate(PHRASES.items())]
    train_df = local_table(spark, rows, "doc_id long, text string, lang string")
    classifier = language_id.train(train_df, ridge=0.3)
    train_spectra = language_id.compute_ngram_spectra(list(PHRASES))
    test_texts = ["the other cat", "sur le chat"]
    dual_coefs = np.linalg.solve(
        train_spectra @ train_spectra.T + 0.3 * np.eye(4), np.eye(2)[[0, 0, 1, 1]]
    )
    kernel = language_id.compute_kernel_matrix(
        pa.array(test_texts), language_id.compute_ngram_spectra(classifier.landmarks)
    )
    expected = (
        language_id.compute_ngram_spectra(test_texts) @ train_spectra.T @ dual_coefs
    )
    assert kernel @ classifier.coefficients == approx(expected, abs=1e-4)

    mostly_french = "the cat sat on the mat " * 500 + "le chat est sur le tapis " * 1000
    assert (
        language_id.identify_languages(
            documents(spark, [mostly_french]), classifier
        ).first()[1]
        == "fr"
    )


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in plain.read(medium_tables, "documents")
    }
    rows = queries.document_languages(spark, medium_tables).filter("held_out").collect()
    assert len(rows) > 200
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.97


def test_small_training_sample_per_language_gives_high_accuracy(spark, medium_tables):
    corpus = read_table(spark, medium_tables, "documents")
    predictions = language_id.identify_languages(
        corpus, language_id.train(corpus, documents_per_language=30)
    )
    assert (
        predictions.join(corpus, "doc_id").filter("language = lang").count()
        > 0.95 * corpus.count()
    )


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    texts = {
        row["doc_id"]: row["text"] or "" for row in plain.read(odd_corpus, "documents")
    }
    rows = queries.document_languages(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, texts[row.doc_id]))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_all_rows_are_undetermined_without_training_labels(repeated_rows):
    classifier = language_id.train(repeated_rows.filter("lang IS NULL"))
    expected = [(doc_id, "und", 0.0) for doc_id in (1, 1, 1, 2)]
    assert_same_rows(
        language_id.identify_languages(repeated_rows, classifier), expected
    )


def test_trains_on_duplicate_landmarks_from_single_language(repeated_rows):
    predictions = language_id.identify_languages(
        repeated_rows, language_id.train(repeated_rows)
    )
    assert [row.language for row in predictions.collect()] == ["en"] * 4
