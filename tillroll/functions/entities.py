"""Decode HTML entities, for which Spark has no built-in function.

The decoder uses SQL lambdas because building the expression through individual Python API calls
takes longer than decoding a small table.
"""

import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr

_ENTITY_OR_TEXT = r"&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+);?|[^&]++|&"

# Spark map lookups are linear scans, so put the entities for Latin text first.
_NAMED_ENTITIES = {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}
_NAMED_ENTITIES_JSON = json.dumps(_NAMED_ENTITIES).replace("'", r"\u0027")

# HTML interprets code points 128 to 159 as Windows-1252, not as control characters.
_WINDOWS_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

# Evaluates to null if the number has too many digits to be a valid code point.
_CODE_POINT = """
    try_cast(coalesce(conv(regexp_extract(token, '^&#[xX]0*([0-9a-fA-F]{1,6});?$'), 16, 10),
                      regexp_extract(token, '^&#0*([0-9]{1,7});?$')) AS int)"""

# Spark's chr only covers 0 to 255, so decode the code point as UTF-32 with a byte order mark.
_CHARACTER = f"""n -> CASE
    WHEN n >= 128 AND n < 160 THEN substr('{_WINDOWS_CHARACTERS}', n - 127, 1)
    WHEN (n > 0 AND n < {0xD800}) OR (n > {0xDFFF} AND n <= {sys.maxunicode})
        THEN decode(X'0000FEFF' || unhex(lpad(hex(n), 8, '0')), 'UTF-32')
    ELSE '\N{REPLACEMENT CHARACTER}' END"""

_DECODED_TOKEN = f"""token -> CASE
    WHEN NOT startswith(token, '&') THEN token
    WHEN startswith(token, '&#') THEN transform(array({_CODE_POINT}), {_CHARACTER})[0]
    ELSE coalesce(from_json(r'{_NAMED_ENTITIES_JSON}', 'map<string, string>')[token], token) END"""

_DECODED_TEXT = f"""text -> CASE
    WHEN NOT contains(text, '&') THEN text
    ELSE array_join(
        transform(regexp_extract_all(text, '{_ENTITY_OR_TEXT}', 0), {_DECODED_TOKEN}), '') END"""


def decode_entities(texts: Column) -> Column:
    """Decode named and numeric entities in a string array once: ``&amp;lt;`` becomes ``&lt;``."""
    return call_function("transform", texts, expr(_DECODED_TEXT))
