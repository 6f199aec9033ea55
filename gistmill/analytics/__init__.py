"""Reports and corpus-level analytics built on summaries, keywords and post outcomes."""
