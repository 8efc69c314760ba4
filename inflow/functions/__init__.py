"""Column expressions: JSON messages, validation outcomes and calendar dates."""

from inflow.functions.dates import EPOCH, local_date, utc_date, utc_hour
from inflow.functions.messages import (
    decode_json,
    encode_json,
    message_keys,
    payload_text,
    reject_reason,
    validation_warning,
)

__all__ = [
    "EPOCH",
    "decode_json",
    "encode_json",
    "local_date",
    "message_keys",
    "payload_text",
    "reject_reason",
    "utc_date",
    "utc_hour",
    "validation_warning",
]
