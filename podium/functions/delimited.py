"""Parse delimited file contents stored in a string column into records and cells.

Spark's CSV reader applies one separator and one header to an entire read, but both vary per file
here. All regexes use possessive quantifiers, so they run in linear time and constant stack space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.text import matches_any_word

# Supported separators for published files, in tie-breaking order.
SEPARATORS = {"comma": ",", "tab": "\t", "semicolon": ";"}

_QUOTED = r'"(?:[^"]++|"")*+"?+'
_QUOTED_CONTENT = r'"((?:[^"]++|"")*+)"?+'


@dataclass(frozen=True)
class Quoting:
    """A quoting dialect, defined by regexes for a record, a cell and the quoted part of a cell."""

    record: str
    cell: str
    quoted_part: str

    def records(self, text: Column) -> Column:
        """Split text into records on unquoted line feeds."""
        return F.regexp_extract_all(
            F.concat(F.lit("\n"), text), F.lit(rf"\n({self.record})")
        )

    def first_record(self, text: Column) -> Column:
        return F.regexp_extract(text, rf"\A({self.record})", 1)

    def raw_cells(self, record: Column, separator: Column) -> Column:
        """Split a record on the named separator, preserving each cell's quotes."""
        cells = F.lit(None)
        for name, char in SEPARATORS.items():
            pattern = F.lit(f"{char}({self.cell.format(separator=char)})")
            regex_cells = F.regexp_extract_all(F.concat(F.lit(char), record), pattern)
            split_cells = F.when(record.contains('"'), regex_cells).otherwise(
                F.split(record, char)
            )
            cells = F.when(separator == name, split_cells).otherwise(cells)
        return cells

    def unquote(self, raw_cell: Column) -> Column:
        """Strip the enclosing quotes and unescape the doubled quotes inside them."""
        stripped = F.regexp_replace(raw_cell, self.quoted_part, "$1")
        unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
        return F.when(
            raw_cell.contains('"') & (stripped != raw_cell), unescaped
        ).otherwise(raw_cell)

    def cells(self, record: Column, separator: Column) -> Column:
        return F.transform(self.raw_cells(record, separator), self.unquote)


# A quoted section can start anywhere in a cell. This matches the public page's parser.
QUOTES_ANYWHERE = Quoting(
    record=rf'(?:[^"\n]++|{_QUOTED})*+',
    cell=rf'(?:[^"{{separator}}]++|{_QUOTED})*+',
    quoted_part=_QUOTED_CONTENT,
)

# A quoted section can start only at the beginning of a cell, as in standard CSV.
QUOTES_AT_START = Quoting(
    record=rf"(?:{_QUOTED})?+[^,\n]*+(?:,(?:{_QUOTED})?+[^,\n]*+)*+",
    cell=rf"(?:{_QUOTED})?+[^{{separator}}]*+",
    quoted_part=rf"\A{_QUOTED_CONTENT}",
)


def detect_separator(header: Column) -> Column:
    """Return the name of the most frequent unquoted separator in a header record."""
    unquoted_text = F.regexp_replace(header, _QUOTED, "")
    counts = {
        name: F.regexp_count(unquoted_text, F.lit(char))
        for name, char in SEPARATORS.items()
    }
    max_count = F.greatest(*counts.values())
    return F.coalesce(
        *(F.when(count == max_count, name) for name, count in counts.items())
    )


def column_indexes(header_cells: Column, *names: str) -> Column:
    """Map each header cell to its zero-based index if it matches one of ``names``, else null."""
    return F.transform(
        header_cells, lambda cell, index: F.when(matches_any_word(cell, *names), index)
    )
