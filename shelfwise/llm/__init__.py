"""Preparing a text corpus for language-model training, as Spark jobs."""
