"""Prepare text corpora for language models: filter, deduplicate, search, mix, pack and archive."""
