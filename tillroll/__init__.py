"""tillroll: Spark jobs that find the grand total on OCR'd receipts.

The pipeline runs a recogniser over receipt images, settles OCR restarts,
cleans and labels segments against the annotated total, measures how often OCR
captured the total, prepares layout-aware training sets, and trains, applies
and evaluates a token tagger with MLlib. Every step is a DataFrame function, so
Catalyst plans the whole job and nothing passes through the driver.
"""

__version__ = "0.1.0"
