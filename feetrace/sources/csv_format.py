"""The CSV dialect for all audit reads and writes: RFC 4180 in UTF-8.

Quotes are escaped by doubling, backslashes are literal, and cells may contain line breaks and
leading or trailing whitespace. As in database exports, an unquoted empty cell is null and a quoted
empty cell is an empty string.

Records may end with LF or CRLF. In files with CRLF line endings, Spark's reader normalizes a CRLF
within a cell to LF; all other text is read unchanged.
"""

from uuid import uuid4

_DIALECT = {
    "encoding": "UTF-8",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads any cell that equals `nullValue` as null, even a quoted one. Use a random sentinel
# that appears in no file, so that only unquoted empty cells become null.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": uuid4().hex}
