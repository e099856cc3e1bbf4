"""DataFrame transformations for any labelled dataset.

Each takes a DataFrame first, so it chains with ``DataFrame.transform``. Column names and class
labels are arguments. Operators that count rows honour row weights; see ``weights``.
"""
