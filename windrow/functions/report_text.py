"""Text formatting for window reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report consists of this banner followed by one labeled line per column.
BANNER = "*" * 75
LABELS = {
    "processing_ms": "Processing time: ",
    "expected_ms": "Expected time: ",
    "processed_messages": "Processed messages: ",
    "message_example": "Message example: ",
    "recovered_json": "Recovered json: ",
}


def format_report() -> Column:
    """Format a report row as six lines of text, without a trailing newline."""
    lines = [
        F.concat(F.lit(label), F.col(name).cast("string"))
        for name, label in LABELS.items()
    ]
    return F.concat_ws("\n", F.lit(BANNER), *lines)
