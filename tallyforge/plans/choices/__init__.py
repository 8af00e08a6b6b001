"""Four-choice sentence completion: input preparation and evaluation of a supplied model."""
