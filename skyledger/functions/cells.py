"""Parse and format CSV cells and records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

WHITE_SPACE = " \t\r\n"

# Spark's casts also accept strings such as "41F", "NaN" or "0x1p3", so validate the format first.
DIGITS_PATTERN = r"\A[0-9]++\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# A cell is either quoted, with embedded quotes doubled, or does not start with a quote.
_OPEN_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTED_CELL_PATTERN}"|(?!")(?:[^,\r\n]++|\r(?!\z))*+)'


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (strip(text) == "")


def parse_integer(cell: Column) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding spaces. Return null if invalid."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("int"))


def parse_decimal(cell: Column) -> Column:
    """Parse a finite decimal, allowing an exponent and surrounding spaces. Return null if invalid."""
    number = cell.try_cast("double")
    return F.when(
        cell.rlike(DECIMAL_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def parse_digits(cell: Column) -> Column:
    """Parse a digits-only string as a 64-bit integer. Return null if invalid."""
    return F.when(cell.rlike(DIGITS_PATTERN), cell.try_cast("bigint"))


def parse_as(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as `data_type`. Null strings become empty; invalid numbers and times, null."""
    if isinstance(data_type, StringType):
        return F.coalesce(cell, F.lit(""))
    if isinstance(data_type, IntegralType):
        return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast(data_type))
    return (
        parse_decimal(cell)
        if isinstance(data_type, DoubleType)
        else cell.try_cast(data_type)
    )


def quote_cell(text: Column) -> Column:
    """Wrap the text in double quotes, escaping embedded quotes by doubling them."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_record(cells: Column) -> Column:
    """Format an array of strings as one CSV record, quoting only the cells that need it."""

    def needs_quotes(text: Column) -> Column:
        return (
            text.contains(",")
            | text.contains('"')
            | text.contains("\n")
            | text.contains("\r")
        )

    quoted_cells = F.transform(
        cells, lambda cell: F.when(needs_quotes(cell), quote_cell(cell)).otherwise(cell)
    )
    output_cells = F.when(
        needs_quotes(F.array_join(cells, "")), quoted_cells
    ).otherwise(cells)
    return F.array_join(output_cells, ",", null_replacement="")


def csv_records(content: Column) -> Column:
    """Split CSV content into records on CRLF, preserving line breaks inside quotes."""
    return F.regexp_extract_all(content, F.lit(r'((?:[^"\r\n]++|"[^"]*+")*+)\r\n'), 1)


def is_valid_record(line: Column) -> Column:
    """Check whether a line, without its line feed, is a complete, well-formed UTF-8 CSV record."""
    return F.is_valid_utf8(line) & line.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted cell, and so starts a multiline record."""
    return line.rlike(rf"\A(?:{_CELL_PATTERN},)*+{_OPEN_QUOTED_CELL_PATTERN}\z")


def split_record(line: Column) -> Column:
    """Split a record into cells, or return null if malformed. Unquoted empty cells become null."""

    def unquote_cell(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).when(cell != "", cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"\G,({_CELL_PATTERN})"), 1
    )
    return F.when(is_valid_record(line), F.transform(raw_cells, unquote_cell))
