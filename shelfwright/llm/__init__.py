"""Operators that prepare a text corpus for training a language model. The catalog code does not depend on them."""
