"""Parse fields, numbers, units and CSV cells from test output. Malformed input yields null."""

from kneepoint.functions.sql import let, literal

# Input formats: whitespace characters, a decimal number, and a latency with its unit.
WHITESPACE = " \t\r"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LATENCY = r"[0-9.]+(?:us|ms)"
BYTE_ORDER_MARK = "\ufeff"

_WHITESPACE_CLASS = f"[{WHITESPACE}]"
_NON_WHITESPACE_CLASS = f"[^{WHITESPACE}]"


def full_match(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches the entire ``text``."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def extract_group(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match of ``pattern``, or the empty string."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def _finite_or_null(value: str) -> str:
    # Modulo infinity leaves finite values unchanged and turns infinite ones into NaN.
    return f"nanvl({value} % double('inf'), NULL)"


def number(text: str) -> str:
    """Parse a finite decimal number. Stricter than a cast, which also accepts ``NaN`` or ``5d``."""
    return _finite_or_null(
        f"try_cast(if({full_match(text, NUMBER)}, {text}, NULL) AS double)"
    )


def parse_numbers(texts: str) -> str:
    """Apply :func:`number` to each element, with a fast path for the common all-digit arrays."""
    all_digits = full_match(f"array_join({texts}, '')", "[0-9]{0,300}")
    elementwise = f"transform({texts}, item -> {number('item')})"
    return f"if({all_digits}, try_cast({texts} AS array<double>), {elementwise})"


def fields(line: str) -> str:
    """Split a line into whitespace-delimited fields."""
    return f"regexp_extract_all({line}, {literal(_NON_WHITESPACE_CLASS + '+')}, 0)"


def field(line: str, index: int, pattern: str = f"({_NON_WHITESPACE_CLASS}++)") -> str:
    """Extract what ``pattern`` captures at the zero-based field ``index``, or the empty string.

    The rest of the line is not scanned, so this is far cheaper than splitting all fields.
    """
    return extract_group(
        line,
        rf"\A{_WHITESPACE_CLASS}*+(?:{_NON_WHITESPACE_CLASS}++{_WHITESPACE_CLASS}++){{{index}}}{pattern}",
    )


def parse_number_field(line: str, index: int, ignored_char: str = "") -> str:
    """Parse one field like :func:`number`, after removing ``ignored_char`` from it."""
    # Restricted to these characters, a cast accepts exactly the valid numbers.
    digits = field(
        line, index, f"([-+.0-9eE{ignored_char}]++)(?!{_NON_WHITESPACE_CLASS})"
    )
    return _finite_or_null(
        f"try_cast(replace({digits}, '{ignored_char}', '') AS double)"
    )


def parse_latency_field(line: str, index: int) -> str:
    """Parse the first value with a ``us`` or ``ms`` suffix in a field, in milliseconds."""
    return _to_milliseconds(field(line, index, f"{_NON_WHITESPACE_CLASS}*?({LATENCY})"))


def parse_latency_fields(line: str, start: int, count: int) -> str:
    """Parse ``count`` consecutive fields into an array, like :func:`parse_latency_field`."""
    field_pattern = literal(
        f"(?={_NON_WHITESPACE_CLASS})(?:{_NON_WHITESPACE_CLASS}*?({LATENCY}))?{_NON_WHITESPACE_CLASS}*+"
    )
    latencies = (
        f"slice(regexp_extract_all({line}, {field_pattern}, 1), {start + 1}, {count})"
    )
    return f"transform({latencies}, amount -> if(amount = '0ms', 0D, {_to_milliseconds('amount')}))"


def _to_milliseconds(latency: str) -> str:
    value = _finite_or_null(
        f"try_cast(substring({latency}, 1, length({latency}) - 2) AS double)"
    )
    return f"{value} / if(endswith({latency}, 'us'), 1000, 1)"


def last_line(text: str) -> str:
    """Return the last line, even if blank. A trailing newline does not start a new line."""
    terminated_line = rf"substring_index(substring_index({text}, '\n', -2), '\n', 1)"
    return rf"if(endswith({text}, '\n'), {terminated_line}, substring_index({text}, '\n', -1))"


def split_csv_lines(text: str) -> str:
    """Split CSV text into trimmed lines, dropping the byte order mark and blank lines."""
    body = f"if(startswith({text}, {literal(BYTE_ORDER_MARK)}), substring({text}, 2), {text})"
    return rf"array_remove(transform(split({body}, '\n'), line -> {trim_whitespace('line')}), '')"


def has_data_line(text: str) -> str:
    """Check whether :func:`split_csv_lines` would find a data line, stopping at the first one."""
    padding = f"[{WHITESPACE}\n]*+"
    two_line_pattern = rf"(?s)\A{BYTE_ORDER_MARK}?+{padding}[^\n]++{padding}."
    return f"({text} RLIKE {literal(two_line_pattern)})"


def split_csv_cells(line: str) -> str:
    """Split a CSV line into trimmed cells. The input format does not support quoting."""
    has_whitespace = " OR ".join(
        f"contains({line}, {literal(char)})" for char in WHITESPACE
    )
    cells = f"split({line}, ',')"
    return f"if({has_whitespace}, transform({cells}, cell -> {trim_whitespace('cell')}), {cells})"


def get_cell_by_header(name: str, header: str = "header", cells: str = "cells") -> str:
    """Return the cell for the first header entry that equals the expression ``name``."""
    return f"get({cells}, int(array_position({header}, {name})) - 1)"


def zip_cells_with_header(header: str = "header", cells: str = "cells") -> str:
    """Build a ``(name, cell)`` struct for each distinct header name, in header order."""
    realigned = f"transform(names, name -> {get_cell_by_header('name', header, cells)})"
    values = (
        f"if(size(names) = size({header}), slice({cells}, 1, size(names)), {realigned})"
    )
    pairs = let("names", f"array_distinct({header})", f"arrays_zip(names, {values})")
    return f"cast({pairs} AS array<struct<name: string, cell: string>>)"


def format_csv_line(cells: str) -> str:
    """Format an array of strings as a CSV line, writing nulls as empty cells."""
    return rf"concat(array_join({cells}, ',', ''), '\n')"


def quote_csv_cell(text: str) -> str:
    """Quote free text as a CSV cell, for files intended for spreadsheets."""
    return f"""concat('"', replace({text}, '"', '""'), '"')"""


def escape_markup(text: str) -> str:
    """Escape ``text`` for HTML and XML content and for double-quoted attributes."""
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = f"replace({text}, '{char}', '{entity}')"
    return text
