"""Regular expressions that locate each field of a Common Log Format line.

A line looks like::

    host ident user [dd/Mon/yyyy:HH:mm:ss -0400] "GET /path HTTP/1.0" 200 1234

Each field is searched on its own over the whole line, so damage to one field
leaves the others intact.  The patterns are Java regular expressions, as Spark
evaluates them; ``\\s`` is ``[ \\t\\n\\x0B\\f\\r]`` and ``\\w`` is ASCII only.
"""

# The first token, when it has a dot with one character before and two after
# and is followed by whitespace; group 1 is the host.  The token is taken whole,
# so a long one without an end costs a single pass.
HOST = r"^(?=\S+?\.\S\S)(\S++)\s"

# The bracketed request time, offset of either sign included; group 1.
TIMESTAMP = r"\[(\d\d/\w{3}/\d{4}(?::\d\d){3} [+-]\d{4})\]"

# The quoted request: method, endpoint and an optional protocol (groups 1-3).
REQUEST = r'"(\S+)\s(\S+)(?:\s+(\S*))?"'

# The three-digit status right after the request's closing quote; group 1.
STATUS = r'"\s(\d{3})(?:\s|$)'

# The byte count that ends the line, after the status; group 1.
CONTENT_SIZE = r'"\s\d{3}\s(\d+)\s*$'

# English month abbreviations, January first, matched case-sensitively.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# 1-based (start, length) of each clock part inside the timestamp text
# "dd/Mon/yyyy:HH:mm:ss +hhmm".
DAY_POS = (1, 2)
MONTH_POS = (4, 3)
YEAR_POS = (8, 4)
HOUR_POS = (13, 2)
MINUTE_POS = (16, 2)
SECOND_POS = (19, 2)
