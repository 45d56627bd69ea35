"""Operators that prepare web text for language-model training.

Each module holds one operator as a DataFrame function and a thin job that
applies it to a folder of tables.
"""
