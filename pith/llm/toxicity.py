"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

All stages are cross-fitted over folds of the labelled sample. The trees are trained on features from
out-of-fold lexicons, and the calibration is fitted on out-of-fold margins, so neither stage overfits
to signals that only hold on the training rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, pmod, xxhash64

from pith.llm.boosting import BoostedTrees, Calibration, sigmoid
from pith.llm.corpus import select_id_and_text, sanitize_text
from pith.llm.lexicon import Lexicon, CandidateTerms
from pith.llm.toxicity_features import TextFeatures
from pith.llm.words import map_texts
from pith.plans.scratch import save, short_lived_scratch
from pith.plans.sizing import broadcast_if_small

MAX_LABELLED_ROWS = 20_000
TOXICITY_THRESHOLD = 0.5

_N_FOLDS = 5
# Blending in the raw score preserves the trees' ranking where the calibration curve is flat.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier that takes only text as input."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        margins = self.trees.margins(TextFeatures(texts).matrix(self.lexicon))
        calibrated = self.calibration.apply(margins)
        return pa.array(
            (1 - _RAW_SCORE_WEIGHT) * calibrated + _RAW_SCORE_WEIGHT * sigmoid(margins)
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_labelled_rows`` (doc_id, toxic) rows.

    Label rows containing a null are ignored. Duplicate ids and texts are deduplicated and treated as
    toxic if any of their labels is. With no toxic examples, the model classifies nothing as toxic.
    """
    with short_lived_scratch():
        sample = save(
            _sample_labelled_texts(documents, labels, max_labelled_rows)
        ).frame
        candidates = CandidateTerms(sample)
        lexicons = [candidates.lexicon(without_fold=fold) for fold in range(_N_FOLDS)]
        fold_features = map_texts(
            col("text"),
            partial(_compute_features_per_lexicon, lexicons),
            "array<array<double>>",
        )
        rows = sorted(
            sample.select("toxic", "fold", fold_features[col("fold")]).collect()
        )
    targets, folds, features = (
        np.array([row[i] for row in rows], float) for i in range(3)
    )
    margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        trees = BoostedTrees.fit(features[folds != fold], targets[folds != fold])
        margins[folds == fold] = trees.margins(features[folds == fold])
    trees = BoostedTrees.fit(features, targets)
    return ToxicityModel(candidates.lexicon(), trees, Calibration.fit(margins, targets))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one (doc_id, score) row per input row in a single scan. Empty texts are also scored."""
    return documents.select(
        "doc_id", map_texts(sanitize_text(), model.scores, "double").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each row is scored on its own text."""
    return documents.where(
        map_texts(sanitize_text(), model.scores, "double") < threshold
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, n_rows: int
) -> DataFrame:
    """Sample at most ``n_rows`` (text, toxic, fold) rows, deduplicated by text."""
    any_toxic = bool_or("toxic").alias("toxic")
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(n_rows)
    )
    labelled = select_id_and_text(documents).join(
        broadcast_if_small(sampled_labels, n_rows), "doc_id"
    )
    unique_documents = labelled.groupBy("doc_id").agg(
        F.min("text").alias("text"), any_toxic
    )
    return (
        unique_documents.groupBy("text")
        .agg(any_toxic)
        .withColumn("fold", pmod(F.hash("text"), _N_FOLDS))
    )


def _compute_features_per_lexicon(lexicons: list[Lexicon], texts: pa.Array) -> pa.Array:
    features = TextFeatures(texts)
    return pa.array(
        np.stack([features.matrix(lexicon) for lexicon in lexicons], axis=1).tolist()
    )
