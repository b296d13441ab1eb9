"""Multi-label toxicity scoring with a chain of logistic regression classifiers.

Each classifier uses a text's word features and the probabilities of all earlier categories (Read et
al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities, with the held-out fold also excluded from feature selection. This prevents leakage,
so each classifier weights its predecessors by how well they perform on unseen texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    log,
    pmod,
    posexplode,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from transitlake.errors import UsageError
from transitlake.llm import arrays
from transitlake.llm.text import Words, iter_text_chunks
from transitlake.storage.scratch import save

# Prefix features, used alongside the full word and its suffix so that inflections share a stem.
_STEM_LENGTHS = (4, 5, 6, 7)
_FEATURES_PER_MODEL = 192
# About one feature in a thousand reaches this deviance by chance.
_MIN_EVIDENCE = 5
_L2_PENALTY = 0.005
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model: weights for word features and earlier probabilities, plus a bias."""

    category: str
    of_features: np.ndarray
    of_earlier: np.ndarray
    bias: float
    threshold: float


@dataclass(frozen=True)
class ClassifierChain:
    features: list[str]
    links: list[CategoryClassifier]

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_training_rows: int = 10_000,
        num_folds: int = 4,
    ) -> ClassifierChain:
        """Train on the texts in `docs` to predict the 0/1 `categories` in `labels`, in that order.

        The tables are joined on `doc_id`. Up to `max_training_rows` labelled ids are sampled by
        hash, which bounds all broadcast and collected data. Null labels are ignored for their
        category, and null ids are dropped. Duplicate ids use their maximum labels and minimum text.
        A category with no positive examples, as with empty input, is never flagged.
        """
        if not categories or num_folds < 2:
            raise UsageError("a chain needs a category and two folds")
        label_array = array(
            *(F.max(labels[name].cast("double")) for name in categories)
        )
        sampled_labels = (
            labels.groupBy("doc_id")
            .agg(label_array.alias("truth"))
            .filter("doc_id IS NOT NULL AND array_max(truth) IS NOT NULL")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_training_rows)
        )
        sample = save(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "truth")
            .agg(F.min("text").alias("text"))
            .withColumn("fold", pmod(F.hash("doc_id"), num_folds))
        )
        selected = _select_features(sample.rows, len(categories), num_folds)
        features = sorted({feature for names in selected.values() for feature in names})
        training_set = _TrainingSet(sample.rows, features)
        sample.discard()
        classifiers = [
            training_set.add_link(
                name, [selected.get((index, fold), []) for fold in range(num_folds + 1)]
            )
            for index, name in enumerate(categories)
        ]
        return ClassifierChain(features, classifiers)

    def predict(self, text: Column | str) -> Column:
        """Return a struct with a `<category>` flag and `<category>_score` probability per category.

        Long texts are never truncated. A null or blank text scores 0 and is never flagged.
        """
        names = [
            model.category + suffix for model in self.links for suffix in ("", "_score")
        ]
        types = ["boolean", "double"] * len(self.links)

        @arrow_udf(", ".join(f"`{name}` {dtype}" for name, dtype in zip(names, types)))
        def run_chain(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(self.links)))
            for rows, chunk in iter_text_chunks(texts):
                words = Words.of(chunk)
                row, column, value = _build_design_matrix(words, self.features)
                for index, model in enumerate(self.links):
                    word_logits = np.bincount(
                        row, value * model.of_features[column], len(chunk)
                    )
                    logits = (
                        word_logits
                        + scores[rows, :index] @ model.of_earlier
                        + model.bias
                    )
                    scores[rows, index] = _sigmoid(logits) * (np.diff(words.bounds) > 0)
            columns = [
                column
                for model, score in zip(self.links, scores.T)
                for column in (score > model.threshold, score)
            ]
            return pa.StructArray.from_arrays(columns, names)

        return run_chain(text)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return only `doc_id` and the prediction columns for every row, including duplicates."""
    return docs.select("doc_id", chain.predict("text").alias("chain")).select(
        "doc_id", "chain.*"
    )


def _word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's stems (null if too short), full form ("word ") and suffix (" rd")."""
    lower = pc.utf8_lower(vocabulary)
    trimmed = pc.utf8_trim(lower, string.punctuation)
    word_lengths = pc.utf8_length(trimmed).to_numpy()
    stems = [
        pc.if_else(
            word_lengths >= length, pc.utf8_slice_codeunits(trimmed, 0, length), None
        )
        for length in _STEM_LENGTHS
    ]
    full_word = pc.binary_join_element_wise(trimmed, "", " ")
    suffix = pc.binary_join_element_wise("", pc.utf8_slice_codeunits(lower, -2), " ")
    return [*stems, full_word, suffix]


def _count_features(
    words: Words, ids_by_type: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, feature id, count) arrays from each word's feature ids by type."""
    row_bits = arrays.offsets_to_row_indices(words.bounds).astype(np.int64) << 32
    feature_ids = (ids.fill_null(-1).to_numpy()[words.codes] for ids in ids_by_type)
    pairs, counts = arrays.value_counts(
        np.concatenate([(row_bits | ids)[ids >= 0] for ids in feature_ids])
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_design_matrix(
    words: Words, features: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse design matrix in COO format (rows, columns, values).

    Term frequency and length normalization are both sublinear: one incidental word has little
    weight in a long text, but padding can't hide several.
    """
    feature_names = pa.array(features, pa.string())
    ids_by_type = [
        pc.index_in(values, feature_names)
        for values in _word_features(words.vocabulary)
    ]
    row, column, counts = _count_features(words, ids_by_type)
    return row, column, np.sqrt(counts) / (np.diff(words.bounds)[row] + 50) ** 0.25


def _select_features(
    sample: DataFrame, num_categories: int, num_folds: int
) -> dict[tuple[int, int], list[str]]:
    """Select the top features per (category, held-out fold). Fold `num_folds` uses all rows."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                words = Words.of(chunk)
                features_by_type = _word_features(words.vocabulary)
                encoded = pa.concat_arrays(features_by_type).dictionary_encode()
                size = len(words.vocabulary)
                ids_by_type = [
                    encoded.indices.slice(i * size, size)
                    for i in range(len(features_by_type))
                ]
                row, column, _ = _count_features(words, ids_by_type)
                bounds = row.searchsorted(np.arange(len(chunk) + 1))
                feature_lists = arrays.to_lists(encoded.dictionary.take(column), bounds)
                yield batch.select(["fold", "truth"])[rows].append_column(
                    "features", feature_lists
                )

    models = [
        (category, fold)
        for category in range(num_categories)
        for fold in range(num_folds + 1)
    ]
    counts = [
        expr(
            f"count_if(truth[{category}] = {label} AND fold <> {fold}) AS n{model_idx}_{label}"
        )
        for model_idx, (category, fold) in enumerate(models)
        for label in (0, 1)
    ]
    totals = sample.agg(*counts).first()

    def compute_deviance(model_idx: int) -> Column:
        """Return the Poisson deviance of a feature overrepresented in positive texts, else null."""
        negative_col, positive_col = (f"n{model_idx}_{label}" for label in (0, 1))
        observed = col(positive_col)
        expected = (
            (col(negative_col) + 1)
            * (totals[positive_col] + 1)
            / (totals[negative_col] + 1)
        )
        deviance = observed * log(observed / expected) - observed + expected
        return when(observed > expected, deviance)

    rank_window = Window.partitionBy("model").orderBy(desc("evidence"), "feature")
    top_features = (
        sample.mapInArrow(
            extract_features, "fold int, truth array<double>, features array<string>"
        )
        .select("fold", "truth", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(*counts)
        .select(
            "feature", posexplode(array(*map(compute_deviance, range(len(models)))))
        )
        .toDF("feature", "model", "evidence")
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _FEATURES_PER_MODEL)
        .groupBy("model")
        .agg(sort_array(collect_list("feature")))
    )
    return {
        models[model_idx]: features for model_idx, features in top_features.collect()
    }


class _TrainingSet:
    """The bounded sample as a sparse matrix, with earlier categories' out-of-fold probabilities."""

    def __init__(self, sample: DataFrame, features: list[str]) -> None:
        def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in iter_text_chunks(batch["text"]):
                    row, column, value = _build_design_matrix(Words.of(chunk), features)
                    bounds = row.searchsorted(np.arange(len(chunk) + 1))
                    yield (
                        batch.select(["order", "fold", "truth"])[rows]
                        .append_column(
                            "columns", arrays.to_binary(column.astype(np.int32), bounds)
                        )
                        .append_column(
                            "values", arrays.to_binary(value.astype(np.float32), bounds)
                        )
                    )

        schema = (
            "order long, fold int, truth array<double>, columns binary, values binary"
        )
        with_sort_key = sample.withColumn("order", xxhash64("doc_id"))
        table = with_sort_key.mapInArrow(vectorize, schema).toArrow().sort_by("order")
        self._numbers = {feature: index for index, feature in enumerate(features)}
        self._fold = table["fold"].to_numpy()
        self._truth = table["truth"]
        self._column, bounds = arrays.from_binary(table["columns"], np.int32)
        self._value, _ = arrays.from_binary(table["values"], np.float32)
        self._row = arrays.offsets_to_row_indices(bounds)
        self._earlier: list[np.ndarray] = []

    def add_link(
        self, category: str, features_by_fold: list[list[str]]
    ) -> CategoryClassifier:
        """Fit the next category's classifier with each fold held out in turn, then on all rows."""
        labels = pc.list_element(self._truth, len(self._earlier)).to_numpy()
        has_label = ~np.isnan(labels)
        oof_scores = np.zeros(len(labels))
        for fold, features in enumerate(features_by_fold):
            columns = [self._numbers[feature] for feature in features]
            design = self._design(columns)
            held_out = self._fold == fold
            weights = _fit_logistic(
                design[has_label & ~held_out], labels[has_label & ~held_out]
            )
            oof_scores[held_out] = _sigmoid(design[held_out] @ weights)
        self._earlier.append(oof_scores)
        feature_weights = np.zeros(len(self._numbers))
        feature_weights[columns] = weights[: len(columns)]
        threshold = _best_threshold(oof_scores[has_label], labels[has_label])
        return CategoryClassifier(
            category,
            feature_weights,
            weights[len(columns) : -1],
            weights[-1],
            threshold,
        )

    def _design(self, columns: list[int]) -> np.ndarray:
        """Build a dense matrix of the given features, earlier probabilities and an intercept."""
        column_map = np.full(len(self._numbers), -1)
        column_map[columns] = range(len(columns))
        is_selected = column_map[self._column] >= 0
        dense = np.zeros((len(self._fold), len(columns)))
        dense[self._row[is_selected], column_map[self._column[is_selected]]] = (
            self._value[is_selected]
        )
        return np.column_stack([dense, *self._earlier, np.ones(len(dense))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + _L2_PENALTY * weights
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold that maximizes F1, breaking ties by proximity to 0.5."""
    if not labels.any():
        return 1.0
    thresholds = np.array(sorted(np.linspace(0.1, 0.9, 33), key=lambda t: abs(t - 0.5)))
    flagged = scores > thresholds[:, None]
    return float(
        thresholds[np.argmax(flagged @ labels / (flagged.sum(axis=1) + labels.sum()))]
    )
