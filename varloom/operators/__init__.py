"""DataFrame operators: format parsers and skew-safe building blocks."""
