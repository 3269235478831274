"""Domain transformations for words, preferences, transactions, balances and payments.

These modules are independent of sources and sinks.
"""
