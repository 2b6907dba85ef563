"""Preparing text for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this package imports it.
"""
