"""Column expressions shared by operators and jobs; all run inside the JVM, none is a Python UDF."""

from numflow.functions.clock import bucket_start, pad_hour, utc_date, utc_hour_label
from numflow.functions.french import spell_french
from numflow.functions.labels import labels_text
from numflow.functions.payload import decode_payload, parse_number

__all__ = [
    "bucket_start",
    "decode_payload",
    "labels_text",
    "pad_hour",
    "parse_number",
    "spell_french",
    "utc_date",
    "utc_hour_label",
]
