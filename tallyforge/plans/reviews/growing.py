"""Training set expansion by pseudo-labelling (self-training) and active learning (uncertainty sampling)."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import entropy, least_confidence, margin
from tallyforge.operators.evaluation import macro_scores
from tallyforge.operators.multiclass import Classes, fit_classes
from tallyforge.operators.python_steps import ModelLoader
from tallyforge.operators.reshape import union_all
from tallyforge.operators.training import class_probabilities
from tallyforge.plans.reviews.texts import (
    KEY,
    Embedding,
    encoded_by,
    hashed_words,
    logistic_scorer,
    review_vectors,
    worded_reviews,
)
from tallyforge.sources import schemas
from tallyforge.sources.tables import (
    read_table,
    create_small_table,
    write_table,
    write_tables,
)
from tallyforge.workspace import materialize

LEARNING_CURVE_SCHEMA = "round INT, train_size BIGINT, accuracy DOUBLE, macro_f1 DOUBLE"
SELECTED_SAMPLE_SCHEMA = """
    movie_id BIGINT, review_pos INT, revealed DOUBLE, probabilities ARRAY<DOUBLE>, entropy DOUBLE,
    least_confidence DOUBLE, margin DOUBLE
"""
# Maps each strategy to its uncertainty measure and the sort order that ranks the most uncertain review first.
UNCERTAINTY_STRATEGIES = {
    "entropy": (entropy, F.desc),
    "least_confidence": (least_confidence, F.desc),
    "margin": (margin, F.asc),
}


class _ScoreClassifier:
    """A logistic regression classifier for ``actual`` that maps predicted class indices back to review scores."""

    def __init__(self, train: DataFrame):
        self.classes: Classes = fit_classes(train, "actual")
        self.model: Transformer = logistic_scorer().fit(
            self.classes.labelled(train, "actual")
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        return self.model.transform(reviews).select(
            *reviews.columns,
            self.classes.name(F.col("prediction")).alias("predicted"),
            class_probabilities().alias("probabilities"),
            F.array_max(class_probabilities()).alias("confidence"),
        )

    def progress(self, test: DataFrame) -> tuple[int, float | None, float | None]:
        """Return the training set size, test accuracy and test macro F1."""
        metrics = macro_scores(self.score(test)).select("accuracy", "f1").first()
        return sum(self.classes.sizes), *(metrics or (None, None))


def pseudo_label(
    reviews: DataFrame,
    threshold: float = 0.97,
    iterations: int = 5,
    embed: Embedding = hashed_words,
) -> tuple[DataFrame, DataFrame]:
    """Self-train on high-confidence predictions for unlabelled reviews; return the labels and the learning curve.

    Pseudo-labelled reviews keep the score and confidence they were accepted with. The final model scores the rest.
    """
    vectors = review_vectors(reviews, {"train": 0.8, "test": 0.2}, embed)
    train, test, pool = (
        vectors.filter(F.col("split") == split) for split in ("train", "test", "pool")
    )
    accepted_batches, curve = [], []
    for iteration in range(1, iterations + 1):
        classifier = _ScoreClassifier(train)
        curve.append((iteration, *classifier.progress(test)))
        predictions = materialize(classifier.score(pool))
        is_confident = F.col("confidence") >= threshold
        accepted = predictions.filter(is_confident)
        pool = predictions.filter(~is_confident).select(*vectors.columns)
        accepted_batches.append(accepted.withColumn("adopted_round", F.lit(iteration)))
        if accepted.isEmpty():
            break
        train = train.unionByName(
            accepted.withColumn("actual", F.col("predicted")).select(*vectors.columns)
        )
    remaining_predictions = classifier.score(
        vectors.filter("split != 'pool'").unionByName(pool)
    )
    labels = union_all([*accepted_batches, remaining_predictions]).selectExpr(
        *KEY, "split AS role", "adopted_round", "predicted AS assigned", "confidence"
    )
    return labels, create_small_table(
        reviews.sparkSession, curve, LEARNING_CURVE_SCHEMA
    )


def active_learning(
    reviews: DataFrame,
    pick_by: str = "entropy",
    iterations: int = 5,
    embed: Embedding = hashed_words,
) -> DataFrame:
    """Iteratively query the label of the most uncertain review in the pool; return one row per query.

    ``pick_by`` is ``entropy``, ``least_confidence`` or ``margin``. The pool is unlabelled: each label is looked up
    only after its review is selected.
    """
    vectors = review_vectors(
        reviews.dropna(subset="actual"), {"train": 0.8, "pool": 0.1, "test": 0.1}, embed
    )
    split, (_, sort_order) = F.col("split"), UNCERTAINTY_STRATEGIES[pick_by]
    uncertainty_cols = {
        name: measure(F.col("probabilities"))
        for name, (measure, _) in UNCERTAINTY_STRATEGIES.items()
    }
    was_queried, rows = F.lit(False), []
    for iteration in range(1, iterations + 1):
        classifier = _ScoreClassifier(vectors.filter((split == "train") | was_queried))
        pool = vectors.filter((split == "pool") & ~was_queried).drop("actual")
        candidates = (
            classifier.score(pool)
            .select(*KEY, "probabilities")
            .withColumns(uncertainty_cols)
        )
        selected = candidates.orderBy(sort_order(pick_by), *KEY).first()
        if selected is None:
            break
        movie_id, review_pos, *uncertainty = selected
        is_selected = (F.col("movie_id") == movie_id) & (
            F.col("review_pos") == review_pos
        )
        label = vectors.filter(is_selected).agg(F.max("actual")).first()[0]
        rows.append(
            (
                iteration,
                *classifier.progress(vectors.filter(split == "test")),
                movie_id,
                review_pos,
                label,
                *uncertainty,
            )
        )
        was_queried |= is_selected
    return create_small_table(
        reviews.sparkSession, rows, f"{LEARNING_CURVE_SCHEMA}, {SELECTED_SAMPLE_SCHEMA}"
    )


def run_pseudo_labelling(
    spark: SparkSession,
    raw_films: str,
    output: str,
    threshold: float = 0.97,
    load_encoder: ModelLoader | None = None,
) -> dict[str, int]:
    """Pseudo-label unlabelled reviews by self-training, and write the labels and the learning curve."""
    reviews = worded_reviews(read_table(spark, raw_films, schemas.RAW_FILMS_SCHEMA))
    labels, curve = pseudo_label(reviews, threshold, embed=encoded_by(load_encoder))
    return write_tables({"labels": labels, "learning_curve": curve}, output)


def run_active_learning(
    spark: SparkSession,
    raw_films: str,
    output: str,
    pick_by: str = "entropy",
    load_encoder: ModelLoader | None = None,
) -> int:
    """Run active learning with uncertainty sampling and write the learning curve."""
    reviews = worded_reviews(read_table(spark, raw_films, schemas.RAW_FILMS_SCHEMA))
    return write_table(
        active_learning(reviews, pick_by, embed=encoded_by(load_encoder)), output
    )
