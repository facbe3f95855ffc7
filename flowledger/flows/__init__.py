"""Enrich transactions and aggregate them into daily money flows."""
