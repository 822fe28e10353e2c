"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames: license notices, language
identification, token files, near duplicates, packing, token counts, exact
top-k and approximate neighbour search, source mixing and repeated passages.
``queries`` applies them to the ``documents`` and ``embeddings`` tables.
"""
