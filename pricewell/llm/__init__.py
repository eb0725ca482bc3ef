"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames and a ``*_job`` function that
applies it to the tables of a folder.  ``corpus_pipeline.py`` at the top of the
repository chains five of them.
"""
