"""All questions in this module are synthetic."""

import numpy as np
import pytest

from tallyforge.plans.choices import inputs, queries, scoring, training
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, table_path, write_table
from tests.builders import store, table
from tests.support import (
    data_dir,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)

QUESTIONS = [
    {
        "question_id": 1,
        "split": "train",
        "label": 2,
        "sent1": "A Dog ran",
        "sent2": "It",
        "ending2": "dog dog ran",
    },
    {
        "question_id": 2,
        "split": "train",
        "label": 3,
        "sent1": "Cats",
        "ending1": "cats",
    },
    {"question_id": 3, "split": "validation", "label": 0},
    {"question_id": 4, "split": "test", "label": -1, "sent1": "word " * 600},
]


@pytest.fixture
def questions(spark):
    return table(spark, schemas.CHOICE_QUESTIONS_SCHEMA, QUESTIONS)


def test_candidates_are_padded_per_question_without_a_shuffle(questions):
    candidates = inputs.build_candidate_sequences(questions)
    rows = collect_sorted_tuples(candidates)
    assert rows[0] == (
        1,
        0,
        "A Dog ran It ",
        False,
        [1, 3, 3, 2, 0, 0, 0],
        [1, 1, 1, 1, 0, 0, 0],
    )
    assert rows[8] == (3, 0, "  ", True, [], [])
    assert rows[12][3:] == (None, [4] * 512, [1] * 512)
    assert "Exchange" not in get_physical_plan(candidates)


def test_prompts_with_and_without_examples(questions):
    examples = inputs.select_few_shot_examples(questions.filter("split = 'train'"))
    assert examples == ["A Dog ran It -> dog dog ran [SEP]", "Cats  ->  [SEP]"]
    assert (
        inputs.build_prompts(questions, []).first().few_shot_prompt
        == f"{inputs.FEW_SHOT_HEADER} A Dog ran It -> [SEP]"
    )


def test_evaluation_reports_each_split(spark, questions, tmp_path):
    write_table(questions, f"{tmp_path}/questions", ["split"])
    row_counts = scoring.run_choice_evaluation(
        spark, f"{tmp_path}/questions", str(tmp_path)
    )
    correct, incorrect, blank = collect_records(
        read_table(spark, f"{tmp_path}/answers").orderBy("question_id")
    )
    assert (
        correct["right_probability"] == pytest.approx(np.e**2 / (np.e**2 + 3))
        and correct["error_rank"] is None
    )
    assert (
        incorrect["predicted"],
        incorrect["accuracy"],
        incorrect["error_rank"],
        incorrect["error_context"],
    ) == (1, 0.5, 1, "Cats")
    assert (blank["predicted"], blank["perplexity"]) == (0, pytest.approx(4))
    assert row_counts == {"answers": 3, "confusion_matrix": 3, "class_metrics": 12}


def test_prediction_accepts_custom_model_loader(questions):
    def load_model():
        return lambda contexts, _stems, _endings: np.tile(
            [0.0, 0.0, 0.0, 1.0], (len(contexts), 1)
        )

    assert (
        collect_sorted_tuples(
            scoring.predict_answers(questions, load_model).select("predicted")
        )
        == [(3,)] * 3
    )


def test_prompt_comparison_uses_plain_context_as_baseline(spark, tmp_path):
    example = {
        "question_id": 0,
        "split": "train",
        "label": 0,
        "sent1": "Owls",
        "ending0": "hoot",
    }
    # Each correct ending repeats a word from the context, the few-shot example (two cases), or the instruction.
    validation_rows = [
        {
            "question_id": i,
            "split": "validation",
            "label": 1,
            "sent1": "Bees",
            "ending1": ending,
        }
        for i, ending in enumerate(["bees", "hoot", "owls", "plausible"], 1)
    ]
    report = queries.choice_prompt_comparison(
        spark, store(spark, tmp_path, choice_questions=[example, *validation_rows])
    )
    assert collect_sorted_tuples(report.drop("perplexity")) == [
        ("few_shot", 4, 0.75, 0.5, 200),
        ("instruction", 4, 0.5, 0.25, 100),
        ("plain", 4, 0.25, 0, 0),
    ]


def test_trained_model_outperforms_untrained_model_on_validation(spark, tmp_path):
    training.run_choice_training(
        spark, table_path(data_dir("sf0.1"), "choice_questions"), str(tmp_path)
    )
    trained, untrained = collect_records(
        read_table(spark, f"{tmp_path}/validation").orderBy("model")
    )
    assert (
        trained["accuracy"] >= 0.45 > untrained["accuracy"]
        and trained["perplexity"] < 4
    )
    assert untrained["perplexity"] == pytest.approx(4)
    accuracy_by_split = dict(
        collect_sorted_tuples(
            read_table(spark, f"{tmp_path}/answers")
            .select("split", "accuracy")
            .distinct()
        )
    )
    assert (
        accuracy_by_split["validation"] == trained["accuracy"]
        and accuracy_by_split["test"] is None
    )


def test_identical_endings_get_equal_positive_probabilities_with_extreme_weights(
    questions,
):
    features = training.extract_candidate_features(questions)
    assert training.fit_scorer(features.filter("split = 'test'")) == []
    rows = collect_sorted_tuples(
        training.answer(features, [1e6, 0, 0, 0, 0]).select(
            "question_id", "predicted", "probabilities"
        )
    )
    assert [predicted for _, predicted, _ in rows] == [2, 1, 0, 0] and rows[2][2] == [
        0.25
    ] * 4
    assert all(
        min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        for *_, probabilities in rows
    )
