"""Score document toxicity from the clauses matched by a weighted pattern grammar.

The built-in grammar covers English. Labelled documents are used to learn additional insults and to
calibrate the probability of toxicity from a document's total clause weight and length.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    greatest,
    lit,
    log,
    size,
    tanh,
    when,
)

from tillroll.common.frames import repartition_small_scan
from tillroll.llm.common.arrays import record
from tillroll.llm.common.examples import sample_labelled_texts
from tillroll.llm.common.slices import apply_sliced_udf, sanitise_text, temp_column_name
from tillroll.llm.common.sparse import sigmoid
from tillroll.llm.filters.toxic_grammar import (
    ENGLISH_LEXICON,
    TRIGGERS,
    compose_grammar,
    toxic_clauses,
)
from tillroll.llm.filters.toxic_terms import (
    TermThresholds,
    classify_words,
    learn_insults,
    normalise_and_tokenize,
)
from tillroll.llm.filters.transducers import Transducer

_MATCH_SCHEMA = (
    "n_words long, clauses array<struct<kind: string, weight: double, clause: string>>"
)
_CLAUSES_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "weight": pa.float64(), "clause": pa.string()})
)
_REFERENCE_WORD_COUNT = 200
# Regularisation strength that shrinks each coefficient towards its untrained default.
_PRIOR_PRECISIONS = np.array([0.05, 1.0, 0.5])
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar, learned insults and calibration parameters. The defaults work without training.

    Texts with no match get ``unmatched_score``. Other texts are scored by logistic regression,
    with ``coefficients`` for the intercept, log total clause weight and log relative word count.
    """

    insults: tuple[bytes, ...] = ()
    coefficients: tuple[float, ...] = (0.0, 2.0, 0.0)
    unmatched_score: float = 0.0
    grammar: Transducer = field(default_factory=compose_grammar, repr=False)

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and toxic clauses, parsing only lines with a trigger."""
        texts, words = normalise_and_tokenize(texts)
        symbols = classify_words(words.vocabulary, pa.array(self.insults, pa.binary()))
        lexicon = {
            words.vocabulary[code]: int(symbols[code])
            for code in np.flatnonzero(symbols)
        }
        lexicon |= ENGLISH_LEXICON

        triggers = np.flatnonzero(np.isin(symbols, TRIGGERS)[words.codes])
        offsets = np.searchsorted(triggers, words.bounds)
        clauses = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(offsets)).tolist():
            text = texts[row].as_py().encode() + b"\n"
            line_end = 0
            positions = (
                words.starts[triggers[offsets[row] : offsets[row + 1]]]
                - words.origins[row]
            )
            for position in positions.tolist():
                if position >= line_end:
                    line_end = text.index(b"\n", position)
                    line = text[text.rfind(b"\n", 0, position) + 1 : line_end]
                    clauses[row] += toxic_clauses(
                        line, self.grammar, lambda word: lexicon.get(word, 0)
                    )
        return record(
            n_words=np.diff(words.bounds), clauses=pa.array(clauses, _CLAUSES_TYPE)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and the matched ``toxic_clauses`` to every row.

    Null or empty texts have no clauses and get the minimum score. No shuffle is required, and
    duplicate rows get the same result.
    """
    temp_col = temp_column_name()
    matches = col(temp_col)
    logit = sum(map(Column.__mul__, _calibration_features(matches), model.coefficients))
    matched_score = when(size(matches["clauses"]) > 0, 0.5 + 0.5 * tanh(0.5 * logit))
    output_cols = {
        "toxicity_score": greatest(matched_score, lit(model.unmatched_score)),
        "toxic_clauses": matches["clauses"],
    }
    with_matches = docs.withColumn(
        temp_col, apply_sliced_udf(model.match, _MATCH_SCHEMA, sanitise_text())
    )
    return with_matches.withColumns(output_cols).drop(temp_col)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    thresholds: TermThresholds = TermThresholds(),
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents with a ``toxic`` label of 0 or 1.

    Texts are deduplicated. If there are no examples, the default English model is returned.
    """
    examples = repartition_small_scan(
        sample_labelled_texts(docs, labels, "toxic", max_examples)
    )
    model = ToxicityModel(tuple(learn_insults(examples, thresholds)))

    with_matches = examples.select(
        "label",
        apply_sliced_udf(model.match, _MATCH_SCHEMA, col("text")).alias("found"),
    )
    features = array(
        *(F.round(value, 1) for value in _calibration_features(col("found")))
    )
    buckets = with_matches.groupBy(
        when(size("found.clauses") > 0, features).alias("evidence")
    )
    buckets = buckets.agg(
        F.sum("label").alias("toxic"), count("*").alias("total")
    ).collect()
    for bucket in buckets:
        if bucket.evidence is None:
            model = replace(model, unmatched_score=bucket.toxic / (bucket.total + 1))
    matched_buckets = sorted(
        bucket for bucket in buckets if bucket.evidence is not None
    )
    return replace(
        model, coefficients=_fit_calibration(matched_buckets, model.coefficients)
    )


def _calibration_features(matches: Column) -> list[Column]:
    total_weight = aggregate(
        matches["clauses"]["weight"], lit(0.0), lambda acc, x: acc + x
    )
    return [
        lit(1.0),
        log(total_weight),
        log(matches["n_words"] / _REFERENCE_WORD_COUNT),
    ]


def _fit_calibration(buckets: list, prior: tuple[float, ...]) -> tuple[float, ...]:
    """Estimate the MAP coefficients under a Gaussian prior, using norm-clipped Newton steps."""
    if not buckets:
        return prior
    features, n_toxic, n_total = map(np.array, zip(*buckets, strict=True))
    coefficients = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (n_total * probs - n_toxic) + _PRIOR_PRECISIONS * (
            coefficients - prior
        )
        hessian = features.T * (n_total * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + np.diag(_PRIOR_PRECISIONS), gradient)
        coefficients -= step / max(1.0, 2 * np.linalg.norm(step))
    return tuple(coefficients.tolist())
