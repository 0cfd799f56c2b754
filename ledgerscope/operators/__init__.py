"""Ledger operators: lazy DataFrame -> DataFrame transformations."""
