"""Domain-independent DataFrame operators.

All are designed for skewed inputs in which a single key may hold a third of the rows.
"""
