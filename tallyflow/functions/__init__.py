"""Column expressions for parsing and serializing payloads.

All use only built-in Spark functions, return null instead of raising on invalid input, and do
not depend on the session time zone or ANSI mode.
"""
