"""Corpus preparation for language model training: filtering, deduplication, mixing and web archives.

Operators take a DataFrame of documents with a `text` column, plus `doc_id` if they compare documents.
Ids may be duplicated or null. Null text is treated as empty. Columns added by an operator
replace input columns of the same name, and all other input columns pass through.
"""
