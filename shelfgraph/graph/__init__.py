"""The user-to-book rating graph and the algorithms that run on it."""
