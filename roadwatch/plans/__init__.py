"""Reports built from the operators: the three application reports, their
summaries, feed audits and the batch jobs that deliver them."""
