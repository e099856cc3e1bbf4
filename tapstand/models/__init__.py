"""Train, save, compare and explain MLlib classifiers on any labelled table."""
