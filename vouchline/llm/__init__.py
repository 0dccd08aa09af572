"""Text preprocessing for language-model training: filtering, deduplication, decontamination, tokenization and archives.

Operators take and return DataFrames. Unless its docstring says otherwise, an operator returns one row per input
row, including duplicates, and treats null text as an empty string. Unused input columns are passed through
regardless of their names, except that an output column replaces an input column of the same name.
"""
