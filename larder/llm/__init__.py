"""Operators that prepare text, pages and vectors as language-model training data.

Each module holds one operator; ``jobs`` applies them to whole tables. Nothing
else in the library depends on this subpackage.
"""
