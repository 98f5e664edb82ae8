"""Operations on text corpora and vectors for preparing language-model training data."""
