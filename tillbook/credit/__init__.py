"""Loan applications: parsing, profiling, credit features and the models built on them."""
