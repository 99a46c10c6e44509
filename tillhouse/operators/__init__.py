"""Domain-independent DataFrame operators that are resilient to data skew."""
