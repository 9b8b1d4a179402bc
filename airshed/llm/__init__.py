"""Training-data operations on text corpora and embeddings.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to a folder of tables with production parameters.
"""
