"""Preparing text corpora for training language models: cleaning, removal of
repeats, scoring, tokenizing and packing, each as a Spark job.

Nothing else in the library imports this package.
"""
