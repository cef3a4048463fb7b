"""DataFrame operators that are resilient to key skew."""
