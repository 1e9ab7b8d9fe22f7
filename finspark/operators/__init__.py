"""DataFrame-to-DataFrame operators of the banking and wealth jobs."""
