"""Text preparation for language model training: extraction, filtering, deduplication and mixing.

Each operator is a DataFrame function in its own module. Operators that return their input columns
overwrite any with the same name as an output column and pass the rest through. ``queries`` applies
each operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
