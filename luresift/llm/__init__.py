"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

``quality``              quality filter cascade, ordered by rejections per unit of cost
``filter_audit``         rows removed by each filter under every filter ordering
``line_dedup``           removal of lines shared by many documents
``substring_dedup``      removal of repeated substrings
``simhash``              near-duplicate detection for documents
``embedding_dedup``      near-duplicate detection for embeddings
``secret_scan``          credential detection and redaction
``toxicity``             toxicity scores from a pair of Kneser-Ney models
``lm_scoring``           log-probabilities under an n-gram model of the full corpus
``conversation_repair``  minimum-cost repair of malformed chat transcripts
``bpe``                  byte-level BPE encoding and decoding
``packing``              packing into training sequences of several lengths
``warc``                 dictionary-compressed web archives
``queries``              reports that run each of these on a directory of tables

A documents table has an integer ``doc_id`` column and a ``text`` column. Both are nullable and may contain
duplicates. A word is a run of characters other than ASCII whitespace. Operators that add columns preserve
all rows and all other columns, and overwrite any existing column with the same name.
"""
