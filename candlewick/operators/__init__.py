"""Generic relational operators, independent of domain concepts such as prices or sessions."""
