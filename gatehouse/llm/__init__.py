"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (an id column and a
text column, by default ``doc_id`` and ``text``) or of conversation turns:

``pii``              personal data found by pattern, checksum and context
``mixing``           sources mixed to target weights
``exact_dedup``      one row kept of each group of equal texts
``quality``          a quality score learned from trusted and unlabelled texts
``decontaminate``    documents that contain benchmark passages
``token_counts``     exact token counts at every prefix of a text
``simhash``          near-duplicate groups from 64-bit fingerprints
``substring_dedup``  long passages kept only in the first document holding them
``chat``             reply trees formatted as training conversations
``toxicity``         toxic passages and a document score

``queries`` applies the operators, with production settings, to a folder of
tables. Nothing else in the library imports this package.
"""
