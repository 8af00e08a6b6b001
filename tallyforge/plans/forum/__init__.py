"""A Persian question-and-answer forum: activity reports, text normalisation and search."""
