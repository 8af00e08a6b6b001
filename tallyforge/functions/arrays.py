"""Column expressions for arrays: lists, vectors, logits and class probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.numbers import is_finite


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def arg_max(values: Column) -> Column:
    """Return the zero-based index of the first maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def is_valid_vector(values: Column, dimensions: int) -> Column:
    """Return true if the array consists of exactly ``dimensions`` finite numbers, otherwise false or null."""
    # The NaN check also catches null elements, for which array_contains returns null.
    is_complete = (F.array_size(values) == dimensions) & ~F.array_contains(
        values, F.lit(float("nan")).cast("float")
    )
    return is_complete & is_finite(F.array_min(values)) & is_finite(F.array_max(values))


def log_softmax_at(logits: Column, index: Column) -> Column:
    """Return the log-softmax at ``index``, subtracting the maximum logit to avoid overflow."""
    max_logit = F.array_max(logits)
    return (
        F.get(logits, index)
        - max_logit
        - F.log(array_sum(F.transform(logits, lambda x: F.exp(x - max_logit))))
    )


def entropy(probabilities: Column) -> Column:
    """Return the entropy in nats."""
    return array_sum(
        F.transform(
            probabilities, lambda p: F.when(p > 0, -p * F.log(p)).otherwise(0.0)
        )
    )


def least_confidence(probabilities: Column) -> Column:
    return 1 - F.array_max(probabilities)


def margin(probabilities: Column) -> Column:
    """Return the difference between the top two class probabilities."""
    sorted_probs = F.sort_array(probabilities, asc=False)
    return F.get(sorted_probs, 0) - F.coalesce(F.get(sorted_probs, 1), F.lit(0.0))


def pad_right(values: Column, length: Column, pad_value: int = 0) -> Column:
    return F.concat(
        values, F.array_repeat(F.lit(pad_value), length - F.array_size(values))
    )
