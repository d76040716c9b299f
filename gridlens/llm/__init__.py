"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
the operators to a folder of tables with production parameters.
"""
