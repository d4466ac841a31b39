"""Operators that prepare training text for language models, each working on the whole of its table."""
