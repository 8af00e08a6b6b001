"""Opinion polls: one row per poll and ``candidate``, with ``poll_date``, ``respondents`` and ``support`` in percent."""
