"""Jobs that turn raw text tables into language-model training data.

Each module holds one operator that takes DataFrames and parameters and
returns a DataFrame, plus the thin job that applies it to a folder of tables.
"""
