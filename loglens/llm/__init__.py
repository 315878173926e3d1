"""Preparation of text corpora for training language models: cleaning, deduplication, scoring and tokenisation."""
