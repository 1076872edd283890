"""String column helpers shared by the ingest and decode operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters Python's str.strip() and float() treat as white space: ASCII
# tab..carriage return, the four information separators 0x1c-0x1f, space,
# NEL, no-break space, the Unicode space separators and the line and
# paragraph separators.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def py_strip(col: Column) -> Column:
    """Remove white space from both ends, as Python's ``str.strip()`` does.

    ``btrim`` with a character set is a linear scan from each end, with no
    regular expression.
    """
    return F.btrim(col, F.lit(PY_WHITESPACE))


def utf8_or_null(body: Column) -> Column:
    """Decode bytes as strict UTF-8; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def basename(col: Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(col, "/", -1)


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, without user info or port."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host_port = F.substring_index(authority, "@", -1)
    # Bracketed IPv6 literals keep their colons; otherwise drop ":port".
    host = F.when(host_port.startswith("["), F.regexp_extract(host_port, r"^(\[[^\]]*\])", 1)).otherwise(
        F.substring_index(host_port, ":", 1)
    )
    return F.lower(host)
