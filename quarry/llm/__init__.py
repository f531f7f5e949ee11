"""Preparation of language-model training text: repeated lines and passages, near copies of
documents and vectors, toxicity, personal data, address rules, benchmark leaks, source mixing
and sharding. Each module holds one operator over a DataFrame and the job that applies it to
a folder of tables."""
