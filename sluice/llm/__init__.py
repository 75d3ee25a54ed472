"""Training-data preparation for language models, on Spark DataFrames.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to a
folder of tables. Shared helpers: ``words`` (vectorised word scanning of Arrow batches) and
``tokens`` (tokenizer files and encoding).
"""
