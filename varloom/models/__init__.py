"""Statistical models fitted to the cohort."""
