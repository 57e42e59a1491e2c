"""Preparation of text corpora for training language models, as Spark jobs."""
