"""Text preprocessing for language model training: extraction, cleaning, scoring and packing.

Each operator takes and returns a DataFrame. See ``README.md`` in this folder for the list. Nothing
else in the library depends on this package.
"""
