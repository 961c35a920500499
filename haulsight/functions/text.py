"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, create_map, lit, substring, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ASCII file, group, record and unit separators.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """``text`` without outer white space of any kind; ``trim`` removes only plain spaces.

    Most text starts and ends in visible ASCII, which is three times cheaper to see than to trim.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    bare = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(bare, text).otherwise(btrim(text, lit(characters)))


def map_lookup(text: Column, table: Mapping[str, str | int]) -> Column:
    """What ``table`` lists for the whole of ``text``, or null."""
    return create_map(*[lit(item) for pair in table.items() for item in pair])[text]


def named(name: str) -> Column:
    """The column with exactly this name, even if the name holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
