"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame.  ``queries`` applies
them to the corpus tables of one folder; ``corpus_pipeline.py`` at the top of
the repository chains five of them.
"""
