"""DataFrame -> DataFrame operators: records, tokens, labels, profiles, layout, OCR, tagger."""
