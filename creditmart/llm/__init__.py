"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages); ``jobs`` runs
them over whole tables. Operators take a DataFrame and column names and return a DataFrame.
"""
