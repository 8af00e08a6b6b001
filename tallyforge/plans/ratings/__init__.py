"""Trust-aware features and rating models built from film ratings and a user trust graph."""
