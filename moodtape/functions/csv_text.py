"""Expressions that parse raw CSV text into records, cells and numbers.

Spark's CSV reader applies one column order to all files and normalizes line breaks inside quotes.
These files each have their own header, and post text must be preserved exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoting only begins at the start of a cell. Possessive quantifiers avoid stack overflow on
# long cells.
_QUOTED = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED}")?(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records on LF or CRLF, including the header and blank lines."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD))
    ).otherwise(lines)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted cell."""
    return line.rlike(rf'\A(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}\z')


def closes_quotes(line: Column) -> Column:
    """Return whether a line would close a quoted cell continued from the previous line."""
    return ~line.rlike(rf"\A{_QUOTED}\z")


def parse_cells(record: Column) -> Column:
    """Split a record into cells and unquote them. Text after a closing quote is kept as is."""
    terminated = F.concat(record, F.lit(","))
    pattern = F.lit(f'(?:"({_QUOTED})")?([^,]*+),')
    quoted, unquoted = (
        F.regexp_extract_all(terminated, pattern, group) for group in (1, 2)
    )
    unescaped = F.transform(
        quoted, lambda text: F.replace(text, F.lit('""'), F.lit('"'))
    )
    cells = F.zip_with(
        unescaped, unquoted, lambda content, suffix: F.concat(content, suffix)
    )
    return F.when(record.contains('"'), cells).otherwise(F.split(record, ","))


def parse_integer(cell: Column) -> Column:
    """Parse an integer literal that fits in 64 bits; return null otherwise."""
    return F.when(cell.rlike(_INTEGER), cell.try_cast("long"))


def parse_finite_number(cell: Column) -> Column:
    """Parse a cell as a finite double; return null otherwise."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_whole_number(cell: Column) -> Column:
    """Parse a whole number in any numeric notation, such as '1200.0'; return null otherwise."""
    decimal_value = cell.try_cast("decimal(38, 18)")
    is_whole = (parse_finite_number(cell) % 1 == 0) & (decimal_value % 1 == 0)
    return F.coalesce(
        parse_integer(cell), F.when(is_whole, decimal_value.try_cast("long"))
    )
