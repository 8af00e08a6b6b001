"""Random forests and gradient-boosted trees for large training sets, with MLlib's parameters and semantics.

MLlib stores each row as objects with four bytes per feature, including zeros, and scans all rows for each level of
each model. Here, rows are binned once into compact blocks distributed across partitions. One job per tree level
aggregates the partition histograms for many trees at once, and splits are chosen from the totals. All rows are used;
only the bin edges come from a sample, as in MLlib. Small datasets still use MLlib, which has less startup overhead.
"""
