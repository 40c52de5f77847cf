"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. See the package's `README.md` for what
each operator does and how it scales.
"""
