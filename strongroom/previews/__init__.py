"""Dry runs that preview the output of each step of a yearly run without writing anything.

Previews apply the production load operators to the source tables. Use them to validate a step
before a run or to find where a row is lost or mishandled. State from earlier runs is derived on
the fly.
"""
