from logsignal.functions.arrays import adjacent_pairs, bigram_text, collapse_runs
from logsignal.functions.text import csv_fields, field, naive_fields, split_fields, strip_ends

__all__ = [
    "adjacent_pairs",
    "bigram_text",
    "collapse_runs",
    "csv_fields",
    "field",
    "naive_fields",
    "split_fields",
    "strip_ends",
]
