"""Principal component analysis (PCA) of a vector column."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model and the mean used to centre input vectors."""

    model: PCAModel
    mean: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return self.model.explainedVariance.toArray().tolist()

    def project(self, df: DataFrame, column: str) -> DataFrame:
        """Add centred projections ``pc1``, ``pc2``, etc., with each axis's largest-magnitude loading made positive."""
        axes = self.model.pc.toArray().T
        transformed = self.model.transform(
            df.withColumn("_vector", array_to_vector(F.col(column)))
        )
        coordinates = vector_to_array(F.col("_rotated"))
        projections = {
            f"pc{i + 1}": (coordinates[i] - float(axis @ self.mean))
            * float(np.sign(axis[np.abs(axis).argmax()]))
            for i, axis in enumerate(axes)
        }
        return transformed.withColumns(projections).drop("_vector", "_rotated")


def fit_pca(df: DataFrame, column: str, k: int = 2) -> PrincipalComponents:
    """Fit the top ``k`` principal components of the arrays in ``column``."""
    vectors = df.select(array_to_vector(F.col(column)).alias("_vector"))
    if len(df.select(column).take(2)) < 2:
        raise ValueError("Principal components need at least two vectors")
    mean = vectors.agg(Summarizer.mean(F.col("_vector"))).first()[0].toArray()
    return PrincipalComponents(
        PCA(k=k, inputCol="_vector", outputCol="_rotated").fit(vectors), mean
    )
