"""Tillbook: Spark jobs for a retail sales warehouse and for loan applications with claim histories."""
