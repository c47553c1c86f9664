"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and the query that applies it to the
standard tables: ``quality`` (weak-label classifier), ``class_lm`` (class-based n-gram scoring),
``near_duplicates`` (n-gram Jaccard join), ``passages`` (repeated passages), ``topk`` (exact top-k
inner products), ``neighbours`` (approximate nearest neighbours), ``packing`` (fixed-length training
sequences), ``html_text`` (main text of web pages), ``mixing`` (source weights), ``chat``
(dialogues as chat turns), ``filter_audit`` (how filters interact), ``mixture_packing`` (sequences that mirror the sources) and ``alignment``
(tokens of two vocabularies). ``words``, ``arrays`` and ``ranking`` are among the shared helpers.
"""
