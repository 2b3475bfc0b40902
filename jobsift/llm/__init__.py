"""Operators for training corpora: tokens, duplicates, quality, languages,
toxicity, sampling and vector search over tables of documents."""
