"""Distributed operators that produce exact results under heavy key skew."""
