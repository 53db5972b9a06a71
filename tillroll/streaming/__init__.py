"""Structured Streaming jobs: incremental labelling, live OCR ceiling, continuous OCR."""
