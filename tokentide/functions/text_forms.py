"""Strict parsers for the string values that producers send.

Spark's casts accept padding, partial dates and special values like ``NaN``. These parsers return
null unless the entire string matches the expected format.
"""

_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def to_integer(text: str) -> str:
    """Parse an optional minus sign followed by 1 to 18 digits as a bigint."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def to_number(text: str) -> str:
    """Parse a finite JSON number as a double."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def to_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with at least second precision, assuming UTC if it has no offset.

    The offset is applied manually because Spark's cast does not support offsets beyond 18 hours.
    """
    offset_sign = f"substr({text}, -6, 1)"
    offset_minutes = f"try_cast(substr({text}, -5, 2) AS INT) * 60 + try_cast(substr({text}, -2) AS INT)"
    signed_offset = f"CASE {offset_sign} WHEN '+' THEN {offset_minutes} WHEN '-' THEN -({offset_minutes}) ELSE 0 END"
    local_time = f"IF({offset_sign} IN ('+', '-'), left({text}, length({text}) - 6), replace({text}, 'Z'))"
    utc_timestamp = f"timestamp_micros(unix_micros(try_cast({local_time} || 'Z' AS TIMESTAMP)) - {signed_offset} * 60000000L)"
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', {utc_timestamp}, NULL)"


_PARSERS = {"bigint": to_integer, "double": to_number, "timestamp": to_timestamp}


def requires_parsing(data_type: str) -> bool:
    """Return whether values of ``data_type`` must be parsed from strings."""
    return data_type in _PARSERS


def parse_as_type(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``, or return it unchanged if the type has no parser."""
    return _PARSERS[data_type](text) if requires_parsing(data_type) else text
