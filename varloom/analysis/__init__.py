"""DataFrame transformations for analyzing gene models and variant cohorts."""
