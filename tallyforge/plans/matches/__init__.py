"""Football matches: tournament groups and a model of match results."""
