"""Preparation of language-model training data as Spark jobs."""
