"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Each operator reads only the columns listed in its docstring, so other columns never affect it,
regardless of their names. The rest of the library does not depend on this package.
"""
