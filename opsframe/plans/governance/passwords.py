"""Password rotation helpers. These run in Python because Spark's random functions are not cryptographically secure."""

import json
import re
import secrets
import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

PASSWORD_LENGTH = 32
# Characters that break connection strings.
EXCLUDED_CHARACTERS = '"@/\\'

_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in EXCLUDED_CHARACTERS
)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    _PUNCTUATION,
)
_JSON_SEPARATOR_PATTERN = re.compile(r"[\s:,]*")


def generate_password() -> str:
    """Generate a random password with at least one character from each character class."""
    alphabet = "".join(_CHARACTER_CLASSES)
    while True:
        candidate = "".join(secrets.choice(alphabet) for _ in range(PASSWORD_LENGTH))
        if not any(
            set(candidate).isdisjoint(char_class) for char_class in _CHARACTER_CLASSES
        ):
            return candidate


def replace_json_field(document: str, field_name: str, value: str) -> str:
    """Replace the value of every top-level field named `field_name`, preserving the rest of the JSON text exactly."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    end = document.index("{") + 1
    while document[start := _JSON_SEPARATOR_PATTERN.match(document, end).end()] != "}":
        key, end = decoder.raw_decode(document, start)
        start = _JSON_SEPARATOR_PATTERN.match(document, end).end()
        _, end = decoder.raw_decode(document, start)
        if key == field_name:
            updated_prefix = document[:start] + json.dumps(value)
            document = updated_prefix + document[end:]
            end = len(updated_prefix)
    return document


def with_new_password(payload_column: str) -> Column:
    """Return the payload with a new password. Nondeterministic: each evaluation generates a different one."""

    def rotate_passwords(payloads: pd.Series) -> pd.Series:
        return payloads.map(
            lambda payload: replace_json_field(payload, "password", generate_password())
        )

    return pandas_udf(rotate_passwords, "string").asNondeterministic()(payload_column)
