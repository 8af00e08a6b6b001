"""Finding short benchmark items inside long documents, with built-in functions only.

Jaccard similarity says nothing when one set is a thousand times the other, so the search uses containment MinHash:
a sketch is a set's minimum hashes up to a cut-off, and a document that contains an item contains its sketch.
Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each partition is tuned by itself. Its
cut-off is the lowest at which every sketch holds more shingles than a match may miss, so no match is lost, and
long items get by with a smaller part of their shingles than short ones. An item shorter than a shingle is one
shingle of its own width, with a partition for that width, and documents are probed at every width in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.skew import broadcast_if_small
from tallyforge.workspace import materialize

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each of their characters counts as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)


def _words() -> Column:
    spaced = F.regexp_replace(F.lower("text"), UNSPACED_SCRIPT_PATTERN, " $0 ")
    return F.regexp_extract_all(spaced, F.lit(WORD_PATTERN), 0).alias("words")


def _shingle_starts(width: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))


def _shingle(start: Column, width: int) -> Column:
    return F.concat_ws(
        " ", *[F.get("words", start + offset) for offset in range(width)]
    )


def _shingle_set(width: int) -> Column:
    return F.array_distinct(
        F.transform(_shingle_starts(width), lambda start: _shingle(start, width))
    )


def _shingle_benchmark_items(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Each item's shingles, their width and sorted hashes, how many a match may miss, and its size partition."""
    worded = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    size = F.size("shingles")
    # The margin keeps a product such as 0.8 * 15 from being rounded up past a whole number.
    needed = F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1)).cast("int")
    own_width = F.least(F.size("words"), F.lit(width)).alias("width")
    return worded.select(
        "item_id", own_width, _shingle_set(width).alias("shingles")
    ).withColumns(
        {
            "item_key": F.xxhash64("shingles"),
            "hashes": F.array_sort(
                F.transform("shingles", lambda shingle: F.xxhash64(shingle))
            ),
            "needed": needed,
            "missable": size - needed,
            "partition": F.floor(F.log2(size)),
        }
    )


def _size_partitions(items: DataFrame) -> DataFrame:
    """One row per width and power of two, with its cut-off and the fewest shingles that a match needs."""
    tuning = [
        F.max(F.get("hashes", "missable")).alias("cut_off"),
        F.min("needed").alias("fewest"),
    ]
    return items.groupBy("width", "partition").agg(*tuning)


def _candidate_pairs(
    documents: DataFrame, items: DataFrame, partitions: DataFrame, widths: list[int]
) -> DataFrame:
    """``doc_id, item_key`` where the document's sketch holds as much of the item's as any match must."""
    sketch = F.filter("hashes", lambda value: value <= F.col("cut_off"))
    sketched = items.join(F.broadcast(partitions), ["width", "partition"]).withColumn(
        "sketch", sketch
    )
    required = (F.size("sketch") - F.col("missable")).alias("required")
    index = materialize(
        sketched.select(
            "item_key", required, F.explode("sketch").alias("hash")
        ).distinct()
    )

    # A document probes only the partitions whose items it is long enough to contain.
    highest_first = partitions.orderBy(F.desc("cut_off")).collect()

    def reach(width: int) -> Column:
        parts = [part for part in highest_first if part.width == width]
        reaches = [
            F.when(F.size("words") >= part.fewest, F.lit(part.cut_off))
            for part in parts
        ]
        return F.coalesce(*reaches, F.lit(None).cast("long")).alias(f"reach_{width}")

    def probe(width: int) -> Column:
        return F.struct(
            F.col(f"reach_{width}").alias("reach"),
            F.xxhash64(_shingle(start, width)).alias("hash"),
        )

    worded = documents.select("doc_id", _words())
    start = F.col("start")
    positions = worded.select("*", *map(reach, widths)).withColumn(
        "start", F.explode(_shingle_starts(min(widths)))
    )
    hashed = positions.select("doc_id", F.inline(F.array(*map(probe, widths))))
    hits = hashed.filter("hash <= reach").join(broadcast_if_small(index), "hash")
    counted = hits.groupBy("doc_id", "item_key", "required").agg(
        F.count("*").alias("hits")
    )
    return counted.filter("hits >= required").select("doc_id", "item_key")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """``doc_id, item_id, containment`` wherever a document holds at least ``threshold`` of an item's shingles.

    Takes ``doc_id, text`` and ``item_id, text``. Words are runs of letters and digits, in any case, or single
    characters of a script without spaces. Every candidate is confirmed on the shingles themselves, over the whole
    document. An item shorter than a shingle matches wherever all its words stand in a row. Null and wordless texts
    and documents without an id match nothing; repeated rows give their pair once; an empty table gives no pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = materialize(_shingle_benchmark_items(benchmark, shingle_words, threshold))
    partitions = materialize(_size_partitions(items))
    widths = sorted({part.width for part in partitions.collect()}) or [shingle_words]
    candidates = materialize(_candidate_pairs(documents, items, partitions, widths))
    suspect_ids = broadcast_if_small(candidates.select("doc_id"))
    suspects = (
        documents.select("doc_id", "text")
        .join(suspect_ids, "doc_id", "left_semi")
        .select("doc_id", _words())
    )
    paired = suspects.select(
        "doc_id", F.concat(*map(_shingle_set, widths)).alias("held")
    ).join(
        candidates.join(
            items.select("item_key", "item_id", "shingles", "needed"), "item_key"
        ),
        "doc_id",
    )
    shared = F.size(F.array_intersect("held", "shingles"))
    confirmed = paired.filter(shared >= F.col("needed"))
    return confirmed.groupBy("doc_id", "item_id").agg(
        F.max(shared / F.size("shingles")).alias("containment")
    )
