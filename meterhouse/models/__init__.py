"""Warehouse models, implemented as DataFrame transformations.

Models are independent of where their inputs are stored, so the same function works for an ad hoc
query on the raw tables, the nightly build on materialized tables, and a streaming job.
"""
