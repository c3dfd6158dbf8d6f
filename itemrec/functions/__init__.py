"""Column expressions shared by the operators."""

from itemrec.functions.columns import (
    csv_field,
    epoch_micros,
    epoch_millis,
    is_finite,
    round9,
    score_text,
    utc_day,
)

__all__ = [
    "csv_field",
    "epoch_micros",
    "epoch_millis",
    "is_finite",
    "round9",
    "score_text",
    "utc_day",
]
