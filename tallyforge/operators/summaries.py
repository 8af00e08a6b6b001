"""Summary statistics for box plots, histograms, density curves and heat maps."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product, starmap
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.numbers import is_non_constant, zero_if_negligible
from tallyforge.kernels.vectors import as_matrix, row_blocks, squared_distances
from tallyforge.operators.moments import COLLINEARITY, fit_moments
from tallyforge.operators.quantiles import (
    QUARTILES,
    percentiles,
    quantiles_from_frequencies,
    cumulative_frequencies,
)
from tallyforge.operators.reshape import melt
from tallyforge.operators.skew import lookup_join
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import materialize, spread

TOLERANCE = 1e-9


def compute_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of ``value`` per group."""
    return df.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        (F.stddev_samp("value") * is_non_constant("value").cast("int")).alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments and exact quartiles per ``measure`` and group, dropping rows with a null group key."""
    group_cols = ["measure", *by]
    value = F.col("value")
    frequency = F.col("frequency")
    n = F.sum("frequency")
    frequencies = cumulative_frequencies(melt(df, columns, by), "value", group_cols)
    sum_of_squares = F.sum(
        frequency * F.pow(value - F.col("total_mass") / F.col("total_frequency"), 2)
    )
    return (
        frequencies.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            (F.sum("mass") / n).alias("mean"),
            (
                F.sqrt(F.try_divide(sum_of_squares, n - 1))
                * is_non_constant("value").cast("int")
            ).alias("std"),
            F.min(value).alias("minimum"),
            *quantiles_from_frequencies(QUARTILES),
            F.max(value).alias("maximum"),
        )
    )


def approximate_summary(
    df: DataFrame, value_col: str, distinct_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize in one pass with fixed-size sketches: quartiles within 0.01% of rank, ``distinct_count`` within ~1%."""
    approx_quartiles = F.percentile_approx(value_col, list(QUARTILES.values()), 10_000)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(value_col).alias("mean"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
        *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
        F.hll_sketch_estimate(F.hll_sketch_agg(distinct_col, 15)).alias(
            "distinct_count"
        ),
    )


def compute_boxplot_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts, with fences ``iqr_factor`` IQRs below Q1 and above Q3."""
    group_cols = ["measure", *by]
    frequencies = materialize(
        cumulative_frequencies(melt(df, columns, by), "value", group_cols)
    )
    quartiles = frequencies.groupBy(*group_cols).agg(
        *quantiles_from_frequencies(QUARTILES)
    )
    margin = iqr_factor * (F.col("q3") - F.col("q1")) + TOLERANCE
    within_fences = F.col("value").between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        lookup_join(frequencies, quartiles, group_cols, "inner")
        .groupBy(*group_cols, F.col("total_frequency").alias("n"), *QUARTILES)
        .agg(
            F.min(F.when(within_fences, F.col("value"))).alias("whisker_low"),
            F.max(F.when(within_fences, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(within_fences, 0).otherwise(F.col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and densities in equal-width bins, including empty bins. Only the last bin is right-inclusive.

    All groups share a column's bin edges so that they are comparable. Rows with a null group key are dropped.
    """
    group_cols = ["measure", *by]
    melted = melt(df, columns, by).dropna()
    padding = F.when(is_non_constant("value"), 0.0).otherwise(0.5)
    ranges = melted.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
    )
    low, span = F.col("low"), F.col("span")
    bin_index = (
        F.least(F.floor((F.col("value") - low) * bins / span), F.lit(bins - 1))
        .cast("int")
        .alias("bin")
    )
    # There is one range per input column, so the broadcast is tiny.
    bin_counts = (
        melted.join(F.broadcast(ranges), "measure")
        .groupBy(*group_cols, low, span, bin_index)
        .count()
    )
    histograms = bin_counts.groupBy(*group_cols, low, span).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    n = F.coalesce(F.col("counts")[F.col("bin")], F.lit(0))
    return histograms.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *group_cols,
        "bin",
        (low + F.col("bin") * span / bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * span / bins).alias("bin_high"),
        n.alias("n"),
        (n * bins / (F.col("total") * span)).alias("density"),
    )


def distribution_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute normality diagnostics for each column: 99 Q-Q plot points, mean, median and skewness."""
    melted = melt(df, columns)
    skew_stats = melted.groupBy("measure").agg(
        F.avg("value").alias("mean"),
        F.when(is_non_constant("value"), F.skewness("value")).alias("skewness"),
    )
    normal_quantiles = F.lit(
        [NormalDist().inv_cdf(percent / 100) for percent in range(1, 100)]
    )
    median = F.max(F.when(F.col("percent") == 50, F.col("quantile"))).over(
        Window.partitionBy("measure")
    )
    abs_skew = F.abs("skewness")
    return (
        percentiles(melted, "value", ["measure"])
        .join(skew_stats, "measure")
        .select(
            "measure",
            "percent",
            F.col("quantile").alias("sample_quantile"),
            F.element_at(normal_quantiles, F.col("percent")).alias("normal_quantile"),
            "mean",
            median.alias("median"),
            "skewness",
            F.when(abs_skew > 1, "high")
            .when(abs_skew > 0.5, "moderate")
            .otherwise("symmetric")
            .alias("skew_class"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both columns are non-null; null if either is constant.

    Column pairs are exploded into rows first, because one aggregate per pair would be too large to compile.
    """

    def build_pair(a: str, b: str) -> Column:
        x, y = (
            F.when(
                F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(name).cast("double")
            )
            for name in (a, b)
        )
        return F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), x.alias("x"), y.alias("y")
        )

    pairs = df.select(
        F.inline(
            F.array(*starmap(build_pair, combinations_with_replacement(columns, 2)))
        )
    )
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    upper_triangle = pairs.groupBy("a", "b").agg(
        F.count("x").alias("n"),
        F.when(is_non_constant("x") & is_non_constant("y"), pearson).alias(
            "correlation"
        ),
    )
    symmetric_pairs = [
        F.struct(F.col(a).alias("column_a"), F.col(b).alias("column_b"))
        for a, b in ("ab", "ba")
    ]
    return upper_triangle.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))), "n", "correlation"
    )


def kernel_density(
    df: DataFrame, columns: Sequence[str], grid_size: int = 20
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` with Scott's bandwidth on a regular grid over each column's range.

    ``steps`` holds the grid indices. Kernels are summed within each partition, so only partial grids are shuffled.
    The density is null if the covariance is singular or undefined.
    """
    non_null = df.select(*columns).dropna()
    moments = fit_moments(non_null, columns)
    num_dims = len(columns)
    steps = np.array(list(product(range(grid_size), repeat=num_dims)))
    nodes = moments.minimum + steps * (moments.maximum - moments.minimum) / (
        grid_size - 1
    )
    schema = "node BIGINT, steps ARRAY<INT>, " + ", ".join(
        f"`{name}` DOUBLE" for name in columns
    )
    rows = (
        [(i, step.tolist(), *node) for i, (step, node) in enumerate(zip(steps, nodes))]
        if moments.rows
        else []
    )
    grid = create_small_table(df.sparkSession, rows, schema)
    if len(moments.independent_columns()) < num_dims:
        return grid.select(
            "steps", *columns, F.lit(None).cast("double").alias("density")
        )

    bandwidth = (
        moments.scatter / (moments.rows - 1) * moments.rows ** (-2 / (num_dims + 4))
    )
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(bandwidth)).T
    mean = moments.mean
    whitened_nodes = (nodes - mean) @ whitening_matrix

    def sum_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel_sums = np.zeros(len(whitened_nodes))
        for batch in batches:
            whitened_points = (as_matrix(batch["point"]) - mean) @ whitening_matrix
            for block in row_blocks(len(whitened_points), len(whitened_nodes)):
                kernel_sums += np.exp(
                    -0.5 * squared_distances(whitened_points[block], whitened_nodes)
                ).sum(axis=0)
        yield pa.record_batch(
            {"node": np.arange(len(whitened_nodes)), "mass": kernel_sums}
        )

    points = spread(non_null).select(
        F.array(*columns).cast("array<double>").alias("point")
    )
    scale = float(np.linalg.det(whitening_matrix)) / (
        moments.rows * (2 * np.pi) ** (num_dims / 2)
    )
    by_node = points.mapInArrow(sum_kernels, "node BIGINT, mass DOUBLE").groupBy("node")
    return grid.join(
        by_node.agg(zero_if_negligible(F.sum("mass") * scale).alias("density")), "node"
    ).drop("node")


def grouped_density(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], grid_size: int = 20
) -> DataFrame:
    """Compute a 1D or 2D :func:`kernel_density` for any number of groups, each with its own grid and bandwidth."""
    if len(columns) not in (1, 2):
        raise ValueError("A density per group has one or two dimensions")
    non_null, (x, y) = df.select(*by, *columns).dropna(), (columns[0], columns[-1])
    covariance_scale = F.pow(F.count("*"), -2 / (len(columns) + 4))
    xx, xy, yy = (
        F.covar_samp(a, b) * covariance_scale for a, b in ((x, x), (x, y), (y, y))
    )
    if len(columns) == 1:
        xy, yy = F.lit(0.0), F.lit(1.0)
    determinant = xx * yy - xy * xy
    determinant = F.when(
        is_non_constant(x)
        & is_non_constant(y)
        & (determinant > COLLINEARITY * xx * yy),
        determinant,
    )
    low, high = (
        F.array(*map(agg_fn, columns)).cast("array<double>")
        for agg_fn in (F.min, F.max)
    )
    stats = {
        "n": F.count("*"),
        "xx": xx,
        "xy": xy,
        "yy": yy,
        "determinant": determinant,
        "low": low,
        "high": high,
    }
    fits = non_null.groupBy(*by).agg(
        F.struct(*[value.alias(name) for name, value in stats.items()]).alias("fit")
    )

    fit = F.col("fit")
    steps = [F.col(f"step_{axis}") for axis in range(len(columns))]
    nodes = [
        fit.low[i] + step * (fit.high[i] - fit.low[i]) / (grid_size - 1)
        for i, step in enumerate(steps)
    ]
    dx, dy, *_ = *(node - F.col(name) for node, name in zip(nodes, columns)), F.lit(0.0)
    kernel = F.exp(
        (2 * fit.xy * dx * dy - fit.yy * dx * dx - fit.xx * dy * dy)
        / (2 * fit.determinant)
    )
    contribution = kernel / (
        fit.n * F.sqrt(fit.determinant * (2 * np.pi) ** len(columns))
    )
    grid = [
        F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias(f"step_{axis}")
        for axis in range(len(columns))
    ]
    by_node = (
        lookup_join(non_null, fits, by, "inner").select("*", *grid).groupBy(*by, *steps)
    )
    coordinates = [F.first(node).alias(name) for node, name in zip(nodes, columns)]
    densities = by_node.agg(
        *coordinates, zero_if_negligible(F.sum(contribution)).alias("density")
    )
    return densities.select(*by, F.array(*steps).alias("steps"), *columns, "density")


def summarize_outcomes(
    df: DataFrame, entity_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the distribution of per-entity ``total`` and ``mean`` outcomes within each group."""
    outcomes = df.groupBy(*by, entity_col).agg(
        F.sum(value_col).alias("total"), F.avg(value_col).alias("mean")
    )
    return (
        melt(outcomes, ["total", "mean"], by)
        .groupBy(*by, "measure")
        .agg(
            F.count("*").alias("entities"),
            zero_if_negligible(F.avg("value"), TOLERANCE).alias("average"),
            F.stddev_pop("value").alias("std"),
            (F.stddev_pop("value") / F.sqrt(F.count("*"))).alias("standard_error"),
            F.avg((F.col("value") > 0).cast("int")).alias("share_positive"),
        )
    )
