"""Operators that turn a corpus of texts into training data for language models."""

from subfunnel.llm import (
    bpe,
    fixity,
    language,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    similar_vectors,
    spelling,
    token_alignment,
)
