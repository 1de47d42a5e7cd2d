"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table; ``queries`` applies them
to a folder of tables with their production parameters.
"""
