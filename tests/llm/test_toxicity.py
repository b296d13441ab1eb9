import random

import numpy as np
import pytest

from tests.llm.corpus import frame, make_edge_case_rows, random_text
from transitlake.llm import queries
from transitlake.llm.toxicity import ClassifierChain, score_toxicity

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_toxicity_dataset(num_docs: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels, using nonsense words in place of insults and threats."""
    rng = random.Random(seed)
    docs, labels = [], []
    for doc_id in range(num_docs):
        is_insult, is_threat = rng.random() < 0.2, rng.random() < 0.15
        words = random_text(rng, rng.randrange(10, 300), vocabulary=300).split()
        words += [f"Blorft{rng.randrange(1000)}!" for _ in range(2 * is_insult)]
        words += rng.choices(["zonk", "grunk"], k=2 * is_threat)
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark) -> ClassifierChain:
    docs, labels = make_toxicity_dataset(500, seed=1)
    labels += [labels[0], (None, 1, 1, 1), (-1, 1, 1, 1)]
    labels += [(9000, 0, None, 0), (9004, None, None, None)]
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    return ClassifierChain.fit(
        frame(spark, docs + make_edge_case_rows()), labels_df, CATEGORIES, 400
    )


def test_predicts_all_categories_on_unseen_documents(spark, chain):
    docs, labels = make_toxicity_dataset(200, seed=2)
    predictions = (
        score_toxicity(frame(spark, docs), chain)
        .select("doc_id", *CATEGORIES)
        .collect()
    )
    assert sorted(map(tuple, predictions)) == labels


def test_chain_assigns_high_weights_only_to_correlated_labels(chain):
    _, threat_model, toxic_model = chain.links
    assert toxic_model.of_earlier.min() > 2 > abs(threat_model.of_earlier[0])


def test_edge_case_rows_are_scored_as_non_toxic(spark, chain):
    predictions = score_toxicity(frame(spark, make_edge_case_rows()), chain).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert not any(row.toxic for row in predictions)
    assert [
        row.toxic_score for row in predictions if row.doc_id in (9000, 9002, 9003)
    ] == [0, 0, 0]


def test_overfit_classifier_gets_low_downstream_weight(spark):
    rng = random.Random(3)
    docs = [(doc_id, random_text(rng, 300, vocabulary=15_000)) for doc_id in range(300)]
    random_labels = [(doc_id, *[rng.randrange(2)] * 3) for doc_id, _ in docs]
    labels_df = spark.createDataFrame(random_labels, LABELS_SCHEMA)
    first_model, second_model = ClassifierChain.fit(
        frame(spark, docs), labels_df, CATEGORIES[:2]
    ).links
    assert np.abs(first_model.of_features).max() > 1
    assert second_model.of_earlier[0] < 1


def test_fit_and_score_handle_empty_input(spark):
    empty_chain = ClassifierChain.fit(
        frame(spark, []), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert score_toxicity(frame(spark, []), empty_chain).count() == 0
    assert not score_toxicity(frame(spark, [(1, "zonk")]), empty_chain).first().toxic


def test_precision_and_recall_on_held_out_sample(spark, data_root, tmp_path):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    labels_df.filter("doc_id % 4 <> 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    holdout_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS is_toxic"
    )
    predictions = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(holdout_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.is_toxic for row in predictions)
    assert true_positives > 0.9 * sum(row.is_toxic for row in predictions)
    assert true_positives > 0.95 * sum(row.toxic for row in predictions)
