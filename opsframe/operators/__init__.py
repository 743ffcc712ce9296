"""Domain-agnostic DataFrame operators that stay balanced under heavy key skew."""
