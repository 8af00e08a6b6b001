"""Batch reports over validated payments. All reports include declined and redelivered payments."""
