"""Column-level building blocks (all JVM-side Spark expressions)."""

from scorelake.functions.parse import (
    parse_number, parse_timestamp, parse_int, normalize_text, map_code,
    digits_or_default, blank_to_null,
)
from scorelake.functions.dates import (
    elapsed_days, calendar_days, whole_years, fractional_years, month_start,
)
from scorelake.functions.text import keyword_match, recode, contains_all_in_order
from scorelake.functions.mathx import safe_ratio, log_scale, cap_value, indicator_columns
