"""Preparation of text and vector corpora for model training, as Spark jobs."""
