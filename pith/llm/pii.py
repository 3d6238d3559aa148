"""Detect and redact PII using candidate generators and boosted trees.

Standard formats that pass validation are always treated as PII. Looser generators produce further,
overlapping spans; the trees score each by its format and context, and a calibrated threshold per
kind selects among them. The trees are compiled to SQL, so documents are processed using only
built-in functions, in a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode_outer, expr, sort_array, struct

from pith.llm import pii_candidates as sql
from pith.llm.boosting import BoostedTrees, Calibration
from pith.llm.corpus import sanitize_text

MAX_LABELLED_CANDIDATES = 50_000

_CALIBRATION_FRACTION = 0.3


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees over ``pii_candidates.features``, with a margin threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def selects(self, candidate: str) -> str:
        """Build a SQL predicate that is true when ``candidate`` is classified as PII."""
        margin = self.trees.sql(
            [f"x[{i}]" for i in range(len(sql.features(candidate)))]
        )
        cases = (
            f"WHEN '{kind}' THEN double('{threshold}')"
            for kind, threshold in self.thresholds.items()
        )
        return f"{sql.let('x', _feature_array(candidate), margin)} >= CASE {candidate}.kind {' '.join(cases)} END"


def fit_pii_model(
    examples: DataFrame,
    min_probability: float = 0.5,
    max_candidates: int = MAX_LABELLED_CANDIDATES,
) -> PiiModel:
    """Train on (text, spans) rows, where ``spans`` lists the ground-truth (kind, start, end).

    At most ``max_candidates`` candidates are used, sampled by hash. Some texts are held out from
    training to find, for each kind, the margin at which the isotonically calibrated probability
    reaches ``min_probability``. A kind with no positive examples is never selected.
    """
    texts = examples.select(sanitize_text().alias("text"), "spans")
    candidates = _with_candidates(texts, "loose", sql.LOOSE_GENERATORS)
    is_positive = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    labelled = candidates.withColumn("c", explode_outer("loose")).selectExpr(
        "xxhash64(text) AS draw",
        "c.kind",
        f"{_feature_array('c')} AS features",
        f"{is_positive} IS TRUE AS label",
    )
    rows = (
        labelled.where("kind IS NOT NULL")
        .orderBy(labelled.columns)
        .take(max_candidates)
    )
    features = np.array([row.features for row in rows]).reshape(
        -1, len(sql.features("c"))
    )
    labels = np.array([row.label for row in rows], float)
    kinds = np.array([row.kind for row in rows], str)
    held_out = np.array(
        [row.draw % 100 < 100 * _CALIBRATION_FRACTION for row in rows], bool
    )
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out], depth=4)
    margins, thresholds = trees.margins(features), {}
    for kind in sql.KINDS:
        mask = held_out & (kinds == kind)
        thresholds[kind] = Calibration.fit(margins[mask], labels[mask]).threshold(
            min_probability
        )
    return PiiModel(trees, thresholds)


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return one (doc_id, spans) row per input row; a null or empty text has no spans.

    ``spans`` lists (kind, start, end, base), sorted by start and then in ``KINDS`` order. Base
    spans match the standard formats and are always included. A span selected by the model is
    included unless another span contains it.
    """
    return _with_spans(documents.select("doc_id", "text"), model).select(
        "row.doc_id", "spans"
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace every PII span in the documents with a placeholder such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Texts without spans are unchanged.
    """
    prev_max_ends = sql.exclusive_scan("concat(spans.end, array(0))", "greatest(a, b)")
    gap_text = "array_join(slice(letters, done + 1, coalesce(s.start, size(letters)) - done), '')"
    segment = f"IF(s.start < done, '', concat_ws('', {gap_text}, '<' || upper(s.kind) || '>'))"
    segments = sql.let(
        "letters",
        "split(text, '')",
        f"zip_with(spans, {prev_max_ends}, (s, done) -> {segment})",
    )
    redacted = expr(f"IF(size(spans) = 0, row.text, array_join({segments}, ''))")
    rows = _with_spans(documents, model).select(
        col("row").withField("text", redacted).alias("row")
    )
    return rows.select("row.*")


def _feature_array(candidate: str) -> str:
    return (
        f"CAST(array({', '.join(sql.features(candidate).values())}) AS array<double>)"
    )


def _with_candidates(
    texts: DataFrame, output_col: str, generators: list[sql.CandidateGenerator]
) -> DataFrame:
    matched = texts.withColumn(output_col, expr(sql.matches("text", generators)))
    return matched.withColumn(output_col, expr(sql.matches_to_candidates(output_col)))


def _with_spans(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return (row, text, spans), where ``row`` is the original input row as a struct."""
    rows = documents.select(struct("*").alias("row"), sanitize_text().alias("text"))
    rows = _with_candidates(rows, "standard", sql.BASE_GENERATORS)
    rows = _with_candidates(rows, "loose", sql.LOOSE_GENERATORS)

    def to_sortable_spans(candidates, condition, is_added):
        span = f"named_struct('start', c.start, 'back', -c.end, 'added', {is_added}, 'kind', c.kind)"
        return expr(f"transform(filter({candidates}, c -> {condition}), c -> {span})")

    base_spans = to_sortable_spans("standard", sql.is_valid("c"), "false")
    model_spans = to_sortable_spans("loose", model.selects("c"), "true")
    rows = rows.select(
        "row", "text", sort_array(concat(base_spans, model_spans)).alias("found")
    )

    # Spans are sorted by start, longest first, so a span is contained in another if any earlier
    # span ends at or after its end.
    prev_max_ends = sql.exclusive_scan(
        "transform(found, s -> -s.back)", "greatest(a, b)"
    )
    kind_rank = f"array_position(array{sql.KINDS}, s.kind)"
    span = "named_struct('kind', s.kind, 'start', s.start, 'end', -s.back, 'base', NOT s.added)"
    entry = f"IF(s.added AND -s.back <= reach, NULL, struct(s.start, {kind_rank}, {span} AS span))"
    entries = f"filter(zip_with(found, {prev_max_ends}, (s, reach) -> {entry}), e -> e IS NOT NULL)"
    return rows.selectExpr("row", "text", f"sort_array({entries}).span AS spans")
