"""Loads and reports, with one package per subject area.

The modules in each package operate on DataFrames and tables. ``jobs`` holds the entry points that maintain a
warehouse, ``queries`` runs the same code on a directory of input tables to return a single result, and ``sql``
defines the equivalent reference SQL for the tests.
"""
