"""Staging layer: transforms raw ledgers into labelled transactions with a common schema."""
