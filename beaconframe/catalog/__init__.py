"""Definitions of ping fields, ping kinds and the tables derived from them."""
