"""Dimensionality reduction and nearest neighbour search over stored embeddings."""
