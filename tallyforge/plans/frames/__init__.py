"""Football video frames: pixel features, clustering, regions, and evaluation against ground-truth outlines.

Each frame is a single row, so pixel-level operations run map-side without a shuffle.
All downstream steps, from regions and outlines to scores, are joins and aggregations.
"""
