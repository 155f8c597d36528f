"""Operators that prepare a text corpus for training a language model.

All operators follow the same conventions. Null text is treated as empty. Operators that add
columns return each input row exactly once and preserve its columns, except that a new column
replaces an existing one of the same name. Duplicate rows get identical results. Offsets are
zero-based and end offsets are exclusive.
"""
