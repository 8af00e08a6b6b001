"""Build padded candidate sequences and prompts from multiple-choice questions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import pad_right
from tallyforge.functions.text import or_empty, tokens

CHOICES = range(4)
ENDINGS = [f"ending{choice}" for choice in CHOICES]
MODEL_INPUT_TOKENS = 512

# Templates for the few-shot and instruction prompts.
FEW_SHOT_HEADER = "[CLS] Pattern: Context -> Correct Ending [SEP]"
INSTRUCTION = (
    "Select the most plausible continuation for the given context.\n"
    "Choose from the provided options and respond with the number (0-3) of the correct choice.\n"
    "\n"
    "Context: %s\n"
    "Question: %s"
)


def has_answer() -> Column:
    """Check whether the question has a valid label. Labels are withheld in the test split."""
    return F.col("label").isin(*CHOICES)


def endings() -> Column:
    return F.array(*map(or_empty, ENDINGS))


def _prepend_context(*parts: Column) -> Column:
    return F.concat_ws(" ", or_empty("sent1"), or_empty("sent2"), *parts)


def word_lengths(text: Column) -> Column:
    """Tokenize without a vocabulary: one token per word, with the word's length as its token ID."""
    return F.transform(tokens(text), F.length)


def build_candidate_sequences(
    questions: DataFrame,
    tokenize: Callable[[Column], Column] = word_lengths,
    max_tokens: int = MODEL_INPUT_TOKENS,
) -> DataFrame:
    """Return four rows per question, each with a full candidate text, its token IDs and its attention mask.

    Sequences are truncated to ``max_tokens`` and padded to the longest of the four. That length is computed before
    exploding the question to avoid a shuffle. ``tokenize`` may be a pandas UDF wrapping a real tokenizer.
    """
    texts = [_prepend_context(or_empty(ending)) for ending in ENDINGS]
    encoded = questions.select(
        "question_id",
        "label",
        F.array(*texts).alias("text"),
        F.array(*[F.slice(tokenize(text), 1, max_tokens) for text in texts]).alias(
            "ids"
        ),
    )
    with_max_length = encoded.withColumn(
        "longest", F.array_max(F.transform("ids", F.array_size))
    )
    exploded = with_max_length.select(
        "*", F.posexplode(F.arrays_zip("text", "ids")).alias("choice", "own")
    )
    return exploded.select(
        "question_id",
        "choice",
        F.col("own.text").alias("candidate"),
        F.when(has_answer(), F.col("choice") == F.col("label")).alias("is_right"),
        pad_right(F.col("own.ids"), F.col("longest")).alias("input_ids"),
        pad_right(
            F.array_repeat(F.lit(1), F.array_size("own.ids")), F.col("longest")
        ).alias("attention_mask"),
    )


def select_few_shot_examples(train: DataFrame, num_classes: int = 2) -> list[str]:
    """Format the first question of each of the ``num_classes`` lowest labels as a few-shot example."""
    example = _prepend_context(F.lit("->"), F.get(endings(), "label"), F.lit("[SEP]"))
    first_per_label = (
        train.where(has_answer())
        .groupBy("label")
        .agg(F.min_by(example, "question_id").alias("example"))
    )
    return [
        row.example
        for row in first_per_label.orderBy("label").limit(num_classes).collect()
    ]


def few_shot_prompt(examples: list[str]) -> Column:
    """Build a prompt from ``examples`` followed by the question in the same format, without its ending."""
    return F.concat_ws(
        " ",
        F.lit(" ".join([FEW_SHOT_HEADER, *examples])),
        _prepend_context(F.lit("-> [SEP]")),
    )


def instruction_prompt() -> Column:
    return F.format_string(INSTRUCTION, or_empty("sent1"), or_empty("sent2"))


def build_prompts(questions: DataFrame, examples: list[str]) -> DataFrame:
    """Return the few-shot prompt, instruction prompt and candidate endings for each question."""
    return questions.select(
        "question_id",
        few_shot_prompt(examples).alias("few_shot_prompt"),
        instruction_prompt().alias("instruction_prompt"),
        endings().alias("endings"),
    )
