"""Operations that prepare text, web pages and vectors as language-model training data."""
