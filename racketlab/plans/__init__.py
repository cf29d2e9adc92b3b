"""Jobs and reports that read tables, compose operators and models, and write results."""
