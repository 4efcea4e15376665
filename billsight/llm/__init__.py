"""Preparation of training text: sharding, near-duplicate removal, classifiers, archives and tokens."""
