"""Prepare text for language-model training: extraction, filtering, deduplication, encoding and packing.

The package is optional, and nothing else in the library imports it. Its operators take DataFrames and
read only the columns they name, so extra columns never cause name collisions. `jobs` applies them to tables.
"""
