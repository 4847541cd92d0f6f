"""DataFrame transformations for the SCD Type 2 history of price bars.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null ``valid_to``
marks it as open. Key comparisons are case- and whitespace-sensitive.
"""
