"""Preparing web-scale text for language-model training.

Each module holds one operator over DataFrames (quality rules, token counts,
toxicity, repeated passages, language-model scores, near duplicates, packing,
fingerprints, URL filters, source mixing) and a function of (spark, data folder)
that applies it to a whole table. Nothing else in tagpulse depends on this package.
"""
