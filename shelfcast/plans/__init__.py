"""Compositions of the operators: lazy layer bundles, the batch pipeline and
one job per published table."""
