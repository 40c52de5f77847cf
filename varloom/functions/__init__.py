"""Column expressions for strict text parsing, VCF field extraction and variant effect predicates."""
