"""Preparing text collections for language-model training.

Every module holds one operator with its general interface and a thin job that
applies it to a folder of Parquet tables:

    url_filter     allow or block page addresses by rules and boosted trees
    mixing         interleave sources to target weights
    fingerprints   one-permutation MinHash fingerprints and their likeness
    token_counts   exact token counts, huge texts in overlapping chunks
    quality        votes of weak quality rules, weighed by their estimated accuracy
    token_files    token ids in seekable compressed files
    toxicity       string-kernel support vector machine over words
    secrets        credentials by pattern and by tests of randomness
    packing        documents into training sequences of fixed length
    simhash        near-duplicate groups by SimHash
    sentence_pieces token ids of SentencePiece models, and their texts
    periodic_runs  stretches that repeat a few words over and over
    whitening      vectors without correlation, with variance one
"""
