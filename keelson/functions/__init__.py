"""Native column expressions shared by batch and streaming plans."""

from keelson.functions.installs import (
    KEY_PREFIX,
    RETENTION_SECONDS,
    age_seconds,
    expiry_of,
    has_keys,
    in_range,
    instant,
    store_key,
    ttl_seconds,
)
from keelson.functions.payload import decode_utf8, parse_user, payload_kind
from keelson.functions.replies import parse_reply
from keelson.functions.timestamps import parse_iso_timestamp, parse_local_timestamp

__all__ = [
    "KEY_PREFIX", "RETENTION_SECONDS", "age_seconds", "expiry_of", "has_keys", "in_range",
    "instant", "store_key", "ttl_seconds", "decode_utf8", "parse_user", "payload_kind",
    "parse_reply", "parse_iso_timestamp", "parse_local_timestamp",
]
