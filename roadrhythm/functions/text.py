"""String expressions for CSV handling, integer parsing, and channel and section names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field. Possessive quantifiers prevent backtracking on long fields.
_COMMA_AND_FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'


def concat_name(first: Column, separator: str, second: Column) -> Column:
    """Concatenate two name parts. Return null if either is null, to avoid a misleading name."""
    return F.concat(first.cast("string"), F.lit(separator), second.cast("string"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas and doubled quotes."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def csv_line(fields: Column) -> Column:
    """Serialize an array of strings as a CSV line, quoting fields where needed."""

    def quote(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote), ",", "")


def parse_integer(text: Column, max_digits: int, signed: bool = True) -> Column:
    """Parse a digit string as a bigint, allowing a leading minus if ``signed``; null if invalid."""
    sign = "-?" if signed else ""
    return F.when(
        text.rlike(rf"\A{sign}\d{{1,{max_digits}}}\z"), text.try_cast("bigint")
    )
