"""Explicit-schema readers, ingest with quarantine, and sinks."""

from corpusflow.sources.tables import SCHEMAS, read_table
from corpusflow.sources.sinks import (
    load_model_tables,
    save_model_tables,
    write_class_probs,
    write_key_values,
    write_label_probs,
    write_phrases,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "write_key_values",
    "write_label_probs",
    "write_phrases",
    "write_class_probs",
    "save_model_tables",
    "load_model_tables",
]
