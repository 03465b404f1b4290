"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the thin job
that runs it over a data folder. Nothing else in the library imports this
package.
"""
