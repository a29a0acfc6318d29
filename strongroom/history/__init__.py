"""Change histories and validity intervals for users and payments, derived from source data."""
