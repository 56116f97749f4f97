"""Operators for preparing text corpora: encoding, packing, filtering, matching and scoring."""
