from collections import Counter

import pyarrow as pa
import pytest

from hopboard.llm.language_id import identify_languages, fit_language_profiles
from hopboard.llm.queries import document_languages
from tests.expected import read_rows, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, "singing ringing both both", "en"),
        (2, "Zeitung ÜBUNG ding both", "de"),
    ]
    rows += [(3, "x", None), (4, None, "fr")]
    return fit_language_profiles(make_documents_df(spark, rows))


def classify(profiles, text):
    return tuple(
        values[0].as_py() for values in profiles.classify(pa.array([text], pa.string()))
    )


def test_known_words_are_scored_by_word_frequency_instead_of_character_ngrams(profiles):
    assert classify(profiles, "BOTH!") == ("en", pytest.approx(2 / 3))
    assert classify(profiles, "“ding”") == ("de", pytest.approx(1 / (1 + 0.5)))


@pytest.mark.parametrize(
    ("text", "language"),
    [("bringing", "en"), ("leitung", "de"), ("qüq", "de"), ("qsq", "en")],
)
def test_unseen_words_back_off_to_shorter_ngrams(profiles, text, language):
    predicted, score = classify(profiles, text)
    assert predicted == language
    assert score > 0.5


def test_handles_edge_case_rows(spark, profiles):
    result = collect_rows(
        identify_languages(
            make_documents_df(spark, [*edge_case_rows(), (1, "12 😀")]), profiles
        )
    )
    assert Counter(row[0] for row in result) == Counter(
        [1, *(row[0] for row in edge_case_rows())]
    )
    assert {row for row in result if row[1] == "und"} == {
        (n, "und", 0.0) for n in (1, 9000, 9001, 9002, 9003)
    }
    assert all(0.5 <= score <= 1 for _, language, score in result if language != "und")


def test_handles_ties_and_empty_input(spark, profiles):
    assert classify(
        fit_language_profiles(make_documents_df(spark, [(1, "a", "y"), (2, "a", "x")])),
        "a",
    ) == ("x", 0.5)
    assert classify(fit_language_profiles(make_documents_df(spark, [])), "a") == (
        "und",
        0.0,
    )
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []


def test_training_sample_is_bounded_and_retains_rare_language(spark):
    rows = [(n, chr(0x4E00 + n) * 10, "zh") for n in range(2000)] + [
        (-1, "oui " * 500, "fr")
    ]
    profiles = fit_language_profiles(
        make_documents_df(spark, rows), sample_characters=200
    )
    assert len(profiles.features) < 200
    assert classify(profiles, "oui")[0] == "fr"


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(larger_sample_dir, "documents")
    }
    result = collect_rows(document_languages(spark, larger_sample_dir))
    is_correct = [
        labels[doc_id] == language
        for doc_id, is_held_out, language, _ in result
        if is_held_out
    ]
    assert len(result) == len(labels)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200
