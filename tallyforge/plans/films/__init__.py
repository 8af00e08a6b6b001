"""Film pipeline: parse crawled pages into raw records, load a six-table catalogue and build model features."""
