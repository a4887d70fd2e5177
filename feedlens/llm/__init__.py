"""Operators for preparing language-model training data.

Each module holds one operator and can be used alone; ``queries`` applies them
to whole tables.  Words are everywhere the maximal runs of bytes other than
ASCII white space, with A-Z lower-cased where a docstring says so.
"""
