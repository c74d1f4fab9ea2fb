"""Tests for lexicon-based toxicity scoring. All insults and obfuscated spellings are synthetic."""

import math
import random
from collections import Counter

import pytest

from gatehold.llm import jobs
from gatehold.llm.lexicon import LENGTH_PRIOR, LexiconMatcher, extract_normalized_words
from gatehold.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    Doc,
    count_docs,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_rows,
)

WEIGHTS = {
    "idiot": 1,
    "loser": 2,
    "scum": 4,
    "trash": 8,
    "shut up": 16,
    "zorg*": 32,
    "zorga": 64,
}


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("IDIOT!!", 1),
        ("1d10t id!ot іdіоt ídíöt id​iot ｉｄｉｏｔ", 6),
        ("l0s3r 1oser", 4),
        ("$cum tr@sh scum$$$ @idiot", 17),
        ("closer idiotic scumble", 0),
        ("the trash can is trash", 8),
        ("Shut \n up, idiot!You", 17),
        ("zorg zorgo zorga", 96),
        ("", 0),
    ],
)
def test_lexicon_matches_after_normalization(text, weight):
    density = LexiconMatcher(WEIGHTS, ["trash can"]).density(text)
    assert density == pytest.approx(
        weight / math.sqrt(len(extract_normalized_words(text)) + LENGTH_PRIOR)
    )


def test_empty_lexicon_matches_nothing():
    assert LexiconMatcher({}, []).density("idiot") == 0


def test_fit_learns_words_and_stems_but_ignores_terms_from_duplicates(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed):
        rare_words = " ".join(
            "grobn" + "".join(rng.choices("cdfhjk", k=5)) for _ in range(3)
        )
        return f"{generate_text(seed, 40)} {rare_words if seed % 2 else 'vrask x vrask'} {generate_text(-seed, 40)}"

    docs = [Doc(n, generate_toxic_text(n)) for n in range(1, 41)] + [
        Doc(n, generate_text(n, 80)) for n in range(100, 500)
    ]
    docs += [Doc(n, f"harmless {generate_toxic_text(2)}") for n in range(41, 100)]
    labels_df = make_labels_df(
        spark, [(doc.doc_id, int(doc.doc_id < 100)) for doc in docs], "toxic"
    )
    model = fit_toxicity(make_documents_df(spark, docs), labels_df)
    assert set(model.weights) - set(ToxicityModel().weights) == {"vrask", "grobn*"}

    unseen_docs = [
        Doc(1, generate_toxic_text(1001)),
        Doc(2, generate_toxic_text(1002)),
        Doc(3, f"harmless {generate_text(1003, 80)}"),
    ]
    assert count_docs(drop_toxic(make_documents_df(spark, unseen_docs), model)) == {
        unseen_docs[2]: 1
    }


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]


def test_handles_edge_case_rows_and_unusable_labels(spark, awkward, awkward_docs):
    model = fit_toxicity(
        awkward_docs, make_labels_df(spark, [(7, 0), (None, 1), (4, None)], "toxic")
    )
    assert model == ToxicityModel()
    scores = score_toxicity(awkward_docs, model).collect()
    assert Counter(map(tuple, scores)) == Counter((doc.doc_id, 0.0) for doc in awkward)
    assert count_docs(drop_toxic(awkward_docs, model)) == Counter(awkward)


def test_detects_toxicity_at_end_of_long_document(spark):
    docs_df = make_documents_df(
        spark, [Doc(1, generate_text(1, 20_000) + " you stupid idiot" * 12)]
    )
    assert drop_toxic(docs_df, ToxicityModel()).collect() == []


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = ToxicityModel({"größ*": 1 / 3, **WEIGHTS}, threshold=0.07)
    model_dir = f"{tmp_path}/model"
    model.save(spark, model_dir)
    with pytest.raises(FileExistsError):
        ToxicityModel().save(spark, model_dir)
    assert ToxicityModel.load(spark, model_dir) == model


def test_empty_input_returns_no_rows(spark, no_docs):
    model = fit_toxicity(no_docs, make_labels_df(spark, [], "toxic"))
    assert score_toxicity(no_docs, model).collect() == []
