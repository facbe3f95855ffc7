"""Inflow and outflow reports by portfolio, account and customer."""
