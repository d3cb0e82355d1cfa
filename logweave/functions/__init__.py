"""Column expressions: log-line fields, time shift, page test, tokenizers and row keys."""

from logweave.functions.logline import (
    LOCAL_OFFSET_HOURS,
    PAGE_SUFFIX,
    VISIT_TIME_FORMAT,
    field,
    fields,
    hour_bit,
    is_directive,
    is_page,
    local_wallclock,
    staging_file,
    visit_time,
)
from logweave.functions.text import (
    composite_key,
    mark_null,
    null_marked,
    single_space_tokens,
    whitespace_tokens,
)

__all__ = [
    "LOCAL_OFFSET_HOURS",
    "PAGE_SUFFIX",
    "VISIT_TIME_FORMAT",
    "composite_key",
    "field",
    "fields",
    "hour_bit",
    "is_directive",
    "is_page",
    "local_wallclock",
    "mark_null",
    "null_marked",
    "single_space_tokens",
    "staging_file",
    "visit_time",
    "whitespace_tokens",
]
