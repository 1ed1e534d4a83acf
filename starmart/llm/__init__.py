"""Preparation of text corpora for language-model training, as Spark DataFrame jobs.

Every operator takes a DataFrame of documents with at least ``doc_id`` and ``text`` (``page_id``,
``url`` and ``html`` for web archives), ignores other columns unless it says otherwise, and treats
``doc_id`` as the document's identity. A null text counts as an empty one.

* ``language_id``      error-correcting output codes over byte n-grams
* ``toxicity``         weak supervision from lexicon and pattern voters
* ``near_duplicates``  exact Jaccard join of word shingles with adaptive prefixes
* ``sharding``         contiguous shards of equal byte size
* ``credentials``      credential detection with linking of complementary parts
* ``packing``          best-fit packing of token pieces into training sequences
* ``language_model``   hashed maximum-entropy language model
* ``decontamination``  benchmark passages in training text
* ``warc``             web archive writing, reading and capture index
* ``quality``          line-first cleaning and document rules
* ``prefix_trie``      conversations that share their first turns, as weighted prefixes
* ``filter_audit``     what text filters remove in every order of applying them
* ``ordered_packing``  sequences cut from the stream of documents with little padding
* ``tokens``           token ids of whole columns of text
* ``queries``          one job per operator, taking ``(spark, source_dir)``
"""
