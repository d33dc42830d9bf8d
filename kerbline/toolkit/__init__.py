"""Domain-agnostic DataFrame utilities that keep task sizes bounded under data skew."""
