"""Graphs of joint account ownership and of payments between the bank's own accounts."""
