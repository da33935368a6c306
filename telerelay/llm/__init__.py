"""Preparing text and embedding tables as training data for language models.

One module per operator, each taking and returning DataFrames; ``queries``
holds ready-to-run jobs over a folder of tables.
"""
