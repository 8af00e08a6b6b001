"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Sentence similarity is the sum of the subsequence kernel over pairs of distinct words, so an insult is still detected
with letters inserted; punctuation within a word and spaces between single letters are removed first. The
Nystroem method (Williams and Seeger, 2001) approximates the kernel with a few hundred landmark words, which makes a
sentence's margin a sum of word scores. Logistic regression combines a text's sentence margins into one score.
"""

import math
import random
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED, random_sort_key
from tallyforge.llm.batches import (
    Columns,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_starts,
)
from tallyforge.llm.hashing import split_words
from tallyforge.llm.linear_models import (
    decision_function,
    fit_logistic,
    fit_svm,
    sigmoid,
)
from tallyforge.llm.string_kernel import SubsequenceKernel
from tallyforge.workspace import materialize, stored

MAX_SENTENCE_WORDS = 32
STEM_LENGTH = 5
DEDUP_SHINGLE_WORDS = 5
SPACE_BETWEEN_LETTERS = r" (?=\p{L}(?![\p{L}\p{N}']))(?<=(?<![\p{L}\p{N}'])\p{L} )"
WORD_CACHE_SIZE = 1_000_000
SENTENCE_BATCH_SIZE = 500
CALIBRATION_FEATURES = ("strongest", "total", "length")


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits and the SVM penalty (``cost``) for a margin violation.

    At most ``documents`` labelled texts are read. Up to ``sentences`` sentences per class are sampled from them, plus
    up to a quarter as many misspelled copies. ``markers`` and ``lookalikes`` limit the two kinds of landmarks: words
    typical of toxic texts, and clean words that resemble them (hard negatives).
    """

    documents: int = 20_000
    sentences: int = 12_000
    markers: int = 384
    lookalikes: int = 128
    cost: float = 4.0


@dataclass(frozen=True)
class TokenizedSentences:
    """Dictionary-encoded sentences for a batch of texts: ``codes`` index into ``words``, and sentence i has
    ``lengths[i]`` distinct words and belongs to text ``texts[i]``."""

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Split at terminal punctuation and every ``MAX_SENTENCE_WORDS`` words, normalizing to lowercase alphanumerics."""
    tokens = split_words(texts)
    text_indices = lengths_to_parent_indices(tokens.lengths)
    is_end = pc.match_substring_regex(tokens.distinct, r"[.!?][^\pL\pN]*$").to_numpy(
        zero_copy_only=False
    )[tokens.codes]
    starts = run_starts(np.cumsum(is_end) - is_end + text_indices)
    is_start = (
        ranges(0, np.diff(starts, append=len(text_indices))) % MAX_SENTENCE_WORDS == 0
    )

    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pN]+", ""
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[tokens.codes]
    sentence_ids = np.cumsum(is_start) - 1
    pairs = np.sort(
        (sentence_ids << 32 | codes)[
            pc.binary_length(normalized.dictionary).to_numpy()[codes] > 0
        ]
    )
    pairs = pairs[run_starts(pairs)]
    lengths = np.bincount(pairs >> 32, minlength=is_start.sum())
    return TokenizedSentences(
        normalized.dictionary, pairs & 0xFFFFFFFF, lengths, text_indices[is_start]
    )


class SentenceSVM:
    """A fitted SVM stored as landmark coefficients, with a bounded cache of word scores."""

    def __init__(
        self, landmarks: list[str], coefficients: np.ndarray, intercept: float
    ):
        self.kernel = SubsequenceKernel(landmarks)
        self.coefficients = coefficients
        self.intercept = intercept
        self.known: dict[str, float] = {}

    def margins(self, sentences: TokenizedSentences) -> np.ndarray:
        if len(self.known) > WORD_CACHE_SIZE:
            self.known = {}
        words = sentences.words.to_numpy(zero_copy_only=False).tolist()
        uncached = [word for word in words if word not in self.known]
        self.known.update(
            zip(uncached, self.kernel.expansion(uncached, self.coefficients).tolist())
        )
        scores = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        sums = np.bincount(
            lengths_to_parent_indices(sentences.lengths),
            scores[sentences.codes],
            len(sentences.lengths),
        )
        return self.intercept + sums

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return log-scaled features per text: maximum and total sentence margin in excess of -0.5, and length."""
        sentences = split_sentences(texts)
        excess = np.maximum(self.margins(sentences) + 0.5, 0)
        max_excess = np.zeros(len(texts))
        np.maximum.at(max_excess, sentences.texts, excess)
        totals = [
            np.bincount(sentences.texts, values, len(texts))
            for values in (excess, sentences.lengths)
        ]
        return np.log1p(np.column_stack([max_excess, *totals]))


@dataclass(frozen=True)
class ToxicityModel:
    machine: SentenceSVM
    calibration: np.ndarray


def _collapse_spaced_letters(df: DataFrame, *keep_columns: str) -> DataFrame:
    return df.select(
        *keep_columns, F.regexp_replace("text", SPACE_BETWEEN_LETTERS, "").alias("text")
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash, so harmless words in a heavily duplicated text are not learned as toxic."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - DEDUP_SHINGLE_WORDS + 1, F.lit(1))
    )
    min_hash = F.array_min(
        F.transform(
            starts,
            lambda start: F.xxhash64(F.slice("words", start, DEDUP_SHINGLE_WORDS)),
        )
    )
    grouped = labelled.withColumn("words", F.split("text", r"\s+")).groupBy(
        "toxic", min_hash
    )
    return grouped.agg(F.min("text").alias("text")).select("toxic", "text")


def _labelled_sentences(piece: pa.RecordBatch) -> Columns:
    sentences = split_sentences(piece["text"])
    words = pa.ListArray.from_arrays(
        lengths_to_offsets(sentences.lengths), sentences.words.take(sentences.codes)
    )
    return {"words": words, "toxic": piece["toxic"].take(sentences.texts)}


def _overrepresented_words(
    words: DataFrame, base_rate: float, min_rate: float, limit: int
) -> list[str]:
    """Return words with a toxic rate of at least ``min_rate`` where the word or its stem is statistically significant."""
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = toxic / (toxic + clean)
    log_ratio = toxic * F.log(rate / base_rate) + F.coalesce(
        clean * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    stems = words.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    stem_scores = stems.where(rate >= min_rate).select(
        "stem", log_ratio.alias("of_stem")
    )
    candidates = words.where(rate >= min_rate).join(stem_scores, "stem", "left")
    significant = candidates.where(
        F.greatest(log_ratio, "of_stem") > math.log(words.count())
    )
    return [
        row.word
        for row in significant.orderBy(log_ratio.desc(), "word").limit(limit).collect()
    ]


def _find_marker_words(sentences: DataFrame, limit: int) -> list[str]:
    """Find words that occur mostly in toxic sentences, falling back to those above the base rate."""
    base_rate = sentences.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    by_word = sentences.select("toxic", F.explode("words").alias("word")).groupBy(
        "word"
    )
    counts = by_word.agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    words = materialize(counts.withColumn("stem", F.substring("word", 1, STEM_LENGTH)))
    return _overrepresented_words(
        words, base_rate, (1 + base_rate) / 2, limit
    ) or _overrepresented_words(words, base_rate, base_rate, limit)


def _find_hard_negatives(
    markers: list[str], clean_sentences: pa.ListArray, limit: int
) -> list[str]:
    """Find the words in clean sentences most similar to the markers, weighted by frequency."""
    words, counts = (
        field.to_numpy(zero_copy_only=False)
        for field in clean_sentences.flatten().value_counts().flatten()
    )
    similarity = SubsequenceKernel(markers).expansion(words, np.ones(len(markers)))
    scores = np.where(np.isin(words, markers), -1, counts * similarity**2)
    return words[np.argsort(-scores, kind="stable")[:limit]].tolist()


def _augment_with_misspellings(
    sentences: pa.ListArray, markers: list[str]
) -> pa.ListArray:
    """Copy the sentences with a random letter inserted in each marker, to widen the margin around such misspellings."""
    rng = random.Random(SEED)
    marker_set = set(markers)

    def misspell(word: str) -> str:
        position = rng.randint(1, len(word))
        return word[:position] + rng.choice(string.ascii_lowercase) + word[position:]

    return pa.array(
        [
            [misspell(w) if w in marker_set else w for w in words]
            for words in sentences.to_pylist()
        ],
        sentences.type,
    )


def _kernel_sums(kernel: SubsequenceKernel, sentences: pa.ListArray) -> np.ndarray:
    encoded = sentences.flatten().dictionary_encode()
    per_word = kernel.matrix(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
    return np.add.reduceat(
        per_word, lengths_to_offsets(sentences.value_lengths().to_numpy())[:-1]
    )


def _fit_sentence_svm(sentences: DataFrame, config: TrainingConfig) -> SentenceSVM:
    """Fit the SVM with clean-text sentences as negatives and toxic-text sentences containing a marker as positives."""
    markers = _find_marker_words(sentences, config.markers)
    if not markers:
        return SentenceSVM(["a"], np.zeros(1), -1.0)

    def sample(df: DataFrame) -> pa.ListArray:
        return (
            df.orderBy(random_sort_key("words"))
            .limit(config.sentences)
            .toArrow()["words"]
            .combine_chunks()
        )

    toxic = sample(
        sentences.where(
            F.col("toxic") & F.exists("words", lambda word: word.isin(markers))
        )
    )
    toxic = pa.concat_arrays(
        [toxic, _augment_with_misspellings(toxic[: config.sentences // 4], markers)]
    )
    clean = sample(sentences.where("NOT toxic"))
    landmarks = markers + _find_hard_negatives(markers, clean, config.lookalikes)
    kernel = SubsequenceKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    examples = pa.concat_arrays([toxic, clean])
    features = np.empty((len(examples), whitening.shape[1]), np.float32)
    for start in range(0, len(examples), SENTENCE_BATCH_SIZE):
        batch = slice(start, start + SENTENCE_BATCH_SIZE)
        features[batch] = _kernel_sums(kernel, examples[batch]) @ whitening
    model = fit_svm(features, np.arange(len(examples)) < len(toxic), config.cost)
    return SentenceSVM(landmarks, whitening @ model[:-1], model[-1])


def _labelled_calibration_features(
    machine: SentenceSVM, piece: pa.RecordBatch
) -> Columns:
    return {
        "toxic": piece["toxic"],
        **dict(zip(CALIBRATION_FEATURES, machine.evidence(piece["text"]).T)),
    }


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``doc_id, text`` and ``doc_id, toxic`` (1 or 0). A text may be one sentence or a whole document.

    Null labels and labels without a document are ignored, an id with conflicting labels is treated as toxic, and texts
    and sentences are deduplicated. Without examples of both classes, every text scores below 0.5.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(random_sort_key("doc_id")).limit(
        config.documents
    )
    joined = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = stored(
        _collapse_spaced_letters(_deduplicate_texts(joined), "toxic"), "labelled-texts"
    )
    tokenized = map_texts(
        sample, _labelled_sentences, "words ARRAY<STRING>, toxic BOOLEAN"
    ).where("size(words) > 0")
    sentences = tokenized.groupBy(F.sort_array("words").alias("words")).agg(
        F.bool_and("toxic").alias("toxic")
    )
    svm = _fit_sentence_svm(stored(sentences, "labelled-sentences"), config)
    schema = ", ".join(
        ["toxic BOOLEAN", *(f"{name} DOUBLE" for name in CALIBRATION_FEATURES)]
    )
    examples = map_texts(
        sample, partial(_labelled_calibration_features, svm), schema
    ).distinct()
    # Drop toxic texts in which the SVM detects nothing: they carry no signal for calibrating its margins.
    examples = examples.where("strongest > 0 OR NOT toxic").toPandas()
    # Append one empty clean example so the calibration set is never empty.
    features = np.vstack(
        [
            examples[list(CALIBRATION_FEATURES)].to_numpy(float),
            np.zeros(len(CALIBRATION_FEATURES)),
        ]
    )
    return ToxicityModel(
        svm,
        fit_logistic(features, np.append(examples["toxic"].to_numpy(bool), False), 0.1),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` (1 is most toxic), scoring each row's full text independently. Requires no shuffle.

    A null text is scored as an empty text with no sentences. Duplicate rows and null ids are scored like any other
    row, and empty input produces empty output.
    """

    def score_batch(piece: pa.RecordBatch) -> Columns:
        features = model.machine.evidence(piece["text"])
        return {
            "doc_id": piece["doc_id"],
            "score": sigmoid(decision_function(features, model.calibration)),
        }

    return map_texts(
        _collapse_spaced_letters(documents, "doc_id"),
        score_batch,
        "doc_id BIGINT, score DOUBLE",
    )
