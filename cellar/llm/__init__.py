"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames:
:mod:`bpe` (byte-level BPE), :mod:`sharding`, :mod:`language`, :mod:`warc`,
:mod:`decontaminate`, :mod:`secrets`, :mod:`similar`, :mod:`scoring`, :mod:`copies` and
:mod:`quality`. :mod:`queries` applies them to whole tables of a data folder.

Operators read only the columns they are told to, so other columns of an input, whatever
their names, never clash with theirs.
"""
