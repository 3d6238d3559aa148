"""Test toxicity features against hand-computed values, and the model on held-out rows.

All abusive text in this file is synthetic.
"""

import random

import pyarrow as pa
import pytest

from pith.llm.lexicon import Lexicon
from pith.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from pith.llm.toxicity_features import TextFeatures
from tests.helpers import multiset, frame, rows
from tests.llm.helpers import (
    documents,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    random_words,
)


def synthetic_text(number):
    """Generate random text, with fake slurs prefixed "grobz" if ``number`` is a multiple of 5."""
    words = random_words(number, 40)
    if number % 5 == 0:
        words[:3] = (f"grobz{suffix}" for suffix in random_words(-number - 1, 3))
    random.Random(number).shuffle(words)
    return " ".join(words)


def labels(spark, label_rows):
    return frame(spark, label_rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    corpus = [(n, synthetic_text(n)) for n in range(300)] + [
        (300, None),
        (None, "x"),
        (1, "again"),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (300, 0),
        (None, 1),
        (7, None),
        (5, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        with_clashing_columns(documents(spark, corpus)),
        with_clashing_columns(labels(spark, label_rows)),
    )


def test_features_match_hand_computed_values():
    texts = [
        "YOU are an 1d10t!!",
        "",
        "sooo nice, isn't it? says you",
        "moron grobzy grobz x",
    ]
    features = TextFeatures(pa.array(texts)).by_name(Lexicon({"grobz*": 7.0}))
    assert features["insult_density"].tolist() == [1 / 4, 0, 0, 1 / 4]
    assert features["seed_proximity"].tolist() == [1 / 3, 0, 0, 0]
    assert features["second_person_rate"].tolist() == [1 / 4, 0, 1 / 6, 0]
    for name in (
        "capitals_rate",
        "exclamation_rate",
        "heavy_punctuation_rate",
        "disguised_rate",
    ):
        assert features[name].tolist() == [1 / 4, 0, 0, 0]
    assert (
        features["stretched_rate"].tolist()
        == features["question_rate"].tolist()
        == [0, 0, 1 / 6, 0]
    )
    assert features["learned_hits"].tolist() == [0, 0, 0, 1]
    assert features["learned_strength"].tolist() == [0, 0, 0, 7]


def test_learns_new_slur_and_detects_it_in_held_out_texts(spark, model):
    assert max(model.lexicon.evidence, key=model.lexicon.evidence.get) == "grobz*"
    held_out_df = documents(spark, [(n, synthetic_text(n)) for n in range(1000, 1200)])
    scores = score_toxicity(held_out_df, model).collect()
    assert sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores) >= 196


def test_scores_all_edge_case_rows(spark, model):
    docs = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "!!! …"),
        (3, random_text(3, 300_000)),
        (4, "x" * 10**6),
    ]
    scores = score_toxicity(
        with_clashing_columns(documents(spark, docs)), model
    ).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in docs]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score == scores[2].score < 0.5


def test_only_toxic_rows_are_dropped(spark, model):
    non_toxic_docs = [
        (1, synthetic_text(1001)),
        (None, synthetic_text(1002)),
        (2, None),
    ]
    filtered_df = drop_toxic(
        with_clashing_columns(
            documents(spark, [*non_toxic_docs, (1, synthetic_text(1000))])
        ),
        model,
    )
    assert rows(filtered_df.select("doc_id", "text")) == multiset(*non_toxic_docs)
    assert preserves_clashing_columns(filtered_df)


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_model_without_positive_labels_drops_no_rows(spark, known):
    corpus_df = documents(spark, [(1, ""), (2, None), (3, synthetic_text(0))])
    untrained_model = fit_toxicity_model(corpus_df, labels(spark, known))
    assert drop_toxic(corpus_df, untrained_model).count() == 3
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
