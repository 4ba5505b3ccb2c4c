"""Fixed values that define how identifiers are recognised and matched.

These are the rules every lookup, report and export in the library shares, kept
in one place so that a lookup and its audit can never disagree.
"""

from __future__ import annotations

# Prefix that marks a tombstoned add-on: its guid was handed to the add-on whose
# database id follows the prefix, e.g. ``guid-reused-by-pk-1072``.
TOMBSTONE_PREFIX = "guid-reused-by-pk-"

# A numeric identifier: ASCII digits only (leading zeros allowed).
ID_PATTERN = r"[0-9]+"

# A guid: a braced UUID of hex digits in either case, or ``name@domain`` /
# ``@name`` built from letters, digits, dot, underscore and hyphen.
GUID_PATTERN = (
    r"\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}"
    r"|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+"
)

# Identifier kinds a line can be classified as, in the order sections are
# printed (ids, then guids, then slugs).
KINDS = ("id", "guid", "slug")

# Tie-break order when one kind has to be picked for a whole list.
DETECT_PREFERENCE = ("guid", "id", "slug")

# Kind picked for a list with no non-empty line.
DEFAULT_KIND = "guid"

# Input kinds a convert list may declare.
INPUT_KINDS = ("auto", "id", "guid", "slug", "user_id")

# Output columns a convert list may ask for, in the default order.
OUTPUT_COLUMNS = ("id", "guid", "slug", "user_id")

# Largest value a 64-bit signed id can hold.
MAX_ID = 9223372036854775807

# White space removed around a line when looking for near misses: space, tab,
# carriage return, line feed, no-break space and zero-width space.
SURROUNDING_SPACE = " \t\r\n\u00a0\u200b"
