"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and
the function that applies it to the tables of a folder. Nothing outside this
package imports it.
"""
