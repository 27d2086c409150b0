"""Parse CSV text stored in a column, where Spark's CSV reader cannot be used.

Records end in LF or CRLF. A field that starts with a double quote may contain commas, line breaks
and doubled quotes, and extends to the end of the text if unterminated. Other quotes and backslashes
are literal characters. Text without quotes uses a plain split. Otherwise, the regexes use only
possessive quantifiers, so matching takes linear time and needs no backtracking stack.
"""

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def records(text: str) -> str:
    """Split CSV text into records, dropping line terminators and blank lines."""
    matches = f"regexp_extract_all({text}, r'{_RECORD}', 1)"
    lines = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    return f"""array_remove(IF(contains({text}, '"'), {matches}, {lines}), '')"""


def first_record(text: str) -> str:
    """Return the first record, or an empty string if there is none."""
    return rf"regexp_extract({text}, r'\A(?:\r?\n)*+{_RECORD}', 1)"


def ends_inside_quotes(line: str, starts_inside_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = f"""concat('"', {line})""" if starts_inside_quotes else line
    unclosed_pattern = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
    return f"""IF(contains({line}, '"'), {text} RLIKE r'{unclosed_pattern}', {starts_inside_quotes})"""


def split_fields(record: str) -> str:
    """Split a CSV record into unquoted field values."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {record}), r',((?:{_QUOTED})?+[^,]*+)', 1)"
    )
    quoted_content = rf"""regexp_extract(field, r'\A"({_QUOTED_CONTENT})', 1)"""
    suffix = rf"regexp_replace(field, r'\A{_QUOTED}', '')"
    unquoted = f"""concat(replace({quoted_content}, '""', '"'), {suffix})"""
    return f"""IF(
        contains({record}, '"'),
        transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field)),
        split({record}, ',')
    )"""
