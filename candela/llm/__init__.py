"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator: deduplication of vectors, word passages, lines, whole
texts and byte strings, a near-duplicate join, main-text extraction from web
pages, a graded quality classifier, source mixing and sequence packing.
``queries`` applies each to the tables of a data folder.
"""
