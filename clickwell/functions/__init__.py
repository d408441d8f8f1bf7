"""Column expressions used by the jobs; all are Spark built-ins, so they run
inside whole-stage code generation."""

from clickwell.functions.parsing import (
    PAYLOAD_SCHEMA,
    decode_payload,
    epoch_ms_to_timestamp,
    is_json_object,
    parse_payload,
    strict_int,
)
from clickwell.functions.funnel import (
    percent_half_up,
    stage_label,
    stage_number,
)
