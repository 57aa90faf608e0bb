"""Inputs: file listings, header binding, landed raw line tables and CSV folder reads."""
