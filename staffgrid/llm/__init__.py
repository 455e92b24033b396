"""Training-data operators over document tables: deduplication, mixing, tokenised output, packing, quality.

Each module holds one operator; ``queries`` applies them to the ``documents`` table of a folder.
"""
