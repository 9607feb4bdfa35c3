"""Parse dump lines of the form ``<doc id="7" url="..." title="...">text</doc>``.

Dumps are not well-formed XML, so fields are located by delimiter and nothing is decoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute markers and delimiters of the dump format.
ID_ATTRIBUTE = "id"
URL_ATTRIBUTE = "url="
ID_START = 'id="'
ID_END = '" url='
BODY_START = '">'
CLOSING_TAG = "</doc>"


def has_article_attributes(line: Column) -> Column:
    """True if the line contains the id and url attribute markers, even if its tag is incomplete."""
    return line.contains(ID_ATTRIBUTE) & line.contains(URL_ATTRIBUTE)


def is_valid_article(line: Column) -> Column:
    """True if the line contains every delimiter needed to extract an id and a body."""
    return line.contains(ID_START) & line.contains(ID_END) & line.contains(BODY_START)


def article_id(line: Column) -> Column:
    """Extract the article id: empty if its delimiters are out of order, null for invalid lines."""
    start = F.instr(line, ID_START) + len(ID_START)
    length = F.greatest(F.instr(line, ID_END) - start, F.lit(0))
    return F.when(is_valid_article(line), line.substr(start, length))


def article_body(line: Column) -> Column:
    """Extract the body, dropping the last ``len(CLOSING_TAG)`` characters; null if invalid."""
    start = F.instr(line, BODY_START) + len(BODY_START)
    length = F.greatest(F.length(line) - len(CLOSING_TAG) - start + 1, F.lit(0))
    return F.when(is_valid_article(line), line.substr(start, length))
