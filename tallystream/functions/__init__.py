"""Column expressions: everything here runs inside the JVM and whole-stage codegen."""

from tallystream.functions.text import (
    split_words, word_count_of, decode_utf8, is_utf8, wrap_message, upper_text,
    nonempty_lines, MESSAGE_TEMPLATE_PREFIX, MESSAGE_TEMPLATE_SUFFIX,
)
from tallystream.functions.codec import (
    long_from_bytes, long_to_bytes, utf8_bytes, state_to_json, state_from_json,
)
