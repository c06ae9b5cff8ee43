"""Corpus preparation for training data: archives, languages, secrets,
toxicity, near duplicates, contamination, source mixing and token files."""
