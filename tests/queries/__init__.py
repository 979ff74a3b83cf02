"""Test each query against reference SQL, a brute-force implementation or its invariants."""
