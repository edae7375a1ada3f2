"""Generic DataFrame operators parameterized by keys, orderings and rules, with no trading logic."""
