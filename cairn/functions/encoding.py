"""Byte and URL encodings: percent-encoding, binary sniffing, upload payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(c: Column, keep_slash: bool = False) -> Column:
    """RFC 3986 percent-encoding of the UTF-8 bytes of a string.

    Letters, digits and '_.-~' stay; every other byte becomes '%XX' with
    upper-case hex.  ``url_encode`` is form encoding, so its '+' (space), '*'
    and '%7E' are corrected.  With ``keep_slash`` '/' stays literal.
    """
    out = F.url_encode(c)
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    out = F.replace(out, F.lit("*"), F.lit("%2A"))
    out = F.replace(out, F.lit("%7E"), F.lit("~"))
    if keep_slash:
        out = F.replace(out, F.lit("%2F"), F.lit("/"))
    return out


# Escapes applied, in this order, to TFVC item paths placed in request URLs.
# '/' and '%' stay as they are, and an already encoded '$' ('%24') is turned back into '$'.
TFVC_PATH_REPLACEMENTS = [
    ("+", "%2B"), ("%24", "$"), ("&", "%26"), (",", "%2C"), (":", "%3A"), (";", "%3B"),
    ("=", "%3D"), ("?", "%3F"), ("@", "%40"), (" ", "%20"), ('"', "%22"), ("<", "%3C"),
    (">", "%3E"), ("#", "%23"), ("{", "%7B"), ("}", "%7D"), ("|", "%7C"), ("\\", "%5C"),
    ("^", "%5E"), ("[", "%5B"), ("]", "%5D"), ("`", "%60"),
]


def tfvc_path_escape(c: Column) -> Column:
    """Escape a TFVC item path with the ordered replacement table above."""
    out = c
    for old, new in TFVC_PATH_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def encode_item_path(c: Column, mode: str) -> Column:
    """Path for a request URL: 'full', 'keep_slash' (RFC 3986) or 'tfvc' (the table above)."""
    if mode == "full":
        return percent_encode(c)
    if mode == "keep_slash":
        return percent_encode(c, keep_slash=True)
    if mode == "tfvc":
        return tfvc_path_escape(c)
    raise ValueError(f"unknown mode {mode!r}")


# Control bytes that mark a file as binary: 0-6, 11, 14-26, 28-31 and 127.
_BINARY_BYTES = r"[\x00-\x06\x0B\x0E-\x1A\x1C-\x1F\x7F]"


def is_binary(content: Column, window: int = 1024) -> Column:
    """Binary when one of the first ``window`` bytes is a control byte; empty content is text.

    The bytes are read as ISO-8859-1 so that each byte is one character.
    """
    head = F.decode(F.substring(content, 1, window), "ISO-8859-1")
    return F.coalesce(head.rlike(_BINARY_BYTES), F.lit(False))


def base64_flat(content: Column) -> Column:
    """Standard padded base64 on one line."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")


def upload_payload(content: Column, mode: str = "auto") -> tuple[Column, Column, Column]:
    """(content_type, encoding, payload) of a file version for upload.

    ``auto``: text that is valid UTF-8 goes as raw text (code page 65001)
    with its line endings kept; binary or invalid UTF-8 goes as base64
    (encoding -1).  ``base64``: every file goes as base64.
    """
    as_text = content.cast("string")
    if mode == "base64":
        raw = F.lit(False)
    elif mode == "auto":
        raw = (~is_binary(content)) & F.is_valid_utf8(as_text)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    content_type = F.when(raw, F.lit("rawText")).otherwise(F.lit("base64encoded"))
    enc = F.when(raw, F.lit(65001)).otherwise(F.lit(-1)).cast("int")
    payload = F.when(raw, as_text).otherwise(base64_flat(content))
    return content_type, enc, payload
