"""NumPy and text helpers that process a single batch, image or page inside a Spark task."""
