"""Column expressions: text cleaning, strict casts and code translation."""

from masterbridge.functions.casts import (
    conversion_fails,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    strict_cast,
    try_convert,
)
from masterbridge.functions.codes import (
    SECURITY_TYPE_DEFAULT,
    SECURITY_TYPE_GROUPS,
    boolean_flag,
    encode_status,
    recode,
    recognised_codes,
    tristate_flag,
)
from masterbridge.functions.text import (
    clean_text,
    extend_path,
    is_blank,
    like_any,
    normalize_code,
    strip_spaces,
    text_with_fallback,
)

__all__ = [
    "SECURITY_TYPE_DEFAULT",
    "SECURITY_TYPE_GROUPS",
    "boolean_flag",
    "clean_text",
    "conversion_fails",
    "epoch_micros",
    "from_epoch_micros",
    "micros_between",
    "encode_status",
    "extend_path",
    "is_blank",
    "like_any",
    "normalize_code",
    "recode",
    "recognised_codes",
    "strict_cast",
    "strip_spaces",
    "text_with_fallback",
    "tristate_flag",
    "try_convert",
]
