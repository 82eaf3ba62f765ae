"""Operators for preparing training text: deduplication, filtering, scrubbing, token work.

Each module holds one operator, a function of DataFrames that names the columns it needs;
``throttlescope.llm.queries`` applies the operators to the tables of a data folder.
"""
