"""Column expressions shared by the batch and streaming jobs."""

from touchline.functions.rounding import r5
from touchline.functions.tags import first_tag_is, has_tag, tag_ids
from touchline.functions.timeutil import (
    batch_start,
    utc_day,
    utc_text,
    utc_timestamp_from_text,
)
from touchline.functions.jsontext import is_single_json_value, top_level_keys

__all__ = [
    "r5",
    "tag_ids",
    "has_tag",
    "first_tag_is",
    "batch_start",
    "utc_day",
    "utc_text",
    "utc_timestamp_from_text",
    "is_single_json_value",
    "top_level_keys",
]
