"""Operations on text corpora for language-model training data.

Each module holds one operation as a function on DataFrames and a thin query
that applies it to a folder of tables.
"""
