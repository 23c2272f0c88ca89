"""Operators that prepare text for language-model training, and the queries built on them.

Each module holds one operator over DataFrames with its own column names as
arguments: ``quality`` and ``toxicity`` (trained scorers), ``exact_dedup`` and
``simhash`` (duplicates), ``repeated_text`` (passages that documents share),
``collocations`` (phrases), ``prefix_trie`` (conversations), ``mixing``, ``packing`` and ``token_counts`` (what
reaches the model), ``html_text`` and ``url_rules`` (web pages) and
``nearest`` (vector search). ``queries`` applies them to whole tables.

All operators share these rules. A null text counts as an empty one, an empty
table gives an empty result with the same columns, repeated rows count as rows
of their own, and extra columns of the input never clash with the result's.
"""
