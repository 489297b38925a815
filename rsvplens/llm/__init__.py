"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; `jobs` applies them to whole
tables stored in a folder.
"""
