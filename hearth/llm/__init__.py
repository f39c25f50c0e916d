"""Training-data operators: search, filtering, deduplication, tokenisation and chat formatting.

Every operator takes DataFrames and column names and returns a DataFrame; the
jobs in ``hearth.llm.jobs`` apply them to whole tables.
"""
