"""Training-data operators for language models: scoring, search, filtering, deduplication, encoding."""
