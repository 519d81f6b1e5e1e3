"""DataFrame-to-DataFrame operators: staging, keyword tagging, matching, summaries, checks."""
