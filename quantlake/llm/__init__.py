"""Operations on text corpora, embeddings and web pages for preparing language-model training data."""
