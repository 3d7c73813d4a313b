"""Operators that prepare web-scale text for language-model training.

Each module holds one operator over DataFrames: license scans, exact, near and
paragraph deduplication, URL filters, WARC archives, quality and toxicity
filters, subword encoding and sequence packing. ``queries`` applies them to a
folder of tables.
"""
