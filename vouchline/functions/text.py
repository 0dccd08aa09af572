"""Column functions for cleaning and parsing strings: missing values, labels, booleans and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    greatest,
    initcap,
    length,
    lit,
    overlay,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    transform,
    when,
)

from vouchline.functions.literals import array_literal, as_column, is_one_of

# Null markers that spreadsheet and DataFrame exports write to CSV files.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted boolean strings. A flag may also be written as 1 or 0.
TRUE_TOKENS = ("true", "True", "TRUE")
FALSE_TOKENS = ("false", "False", "FALSE")

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# IDs, names and phone numbers are exported as hashes in this format.
HASH_PATTERN = r"\A[0-9a-f]{32}\z"

_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_ASCII_WORDS_PATTERN = r"\A(?! )[A-Za-z ]*+(?<! )\z"


def null_if_missing(text: Column | str, otherwise: Column | None = None) -> Column:
    """Return null for a missing-value token, else the text or ``otherwise``. Padded tokens do not match."""
    text = as_column(text)
    return when(
        ~is_one_of(text, MISSING_TOKENS), text if otherwise is None else otherwise
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters: ``o'neil 3rd walk-IN`` becomes ``O'Neil 3Rd Walk-In``.

    ``initcap`` starts words only after spaces, so each run borrows a space and gives it back afterwards.
    """
    spaced = regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0")
    # U+0149 is the only letter whose capitalised form starts with an uncased character (U+02BC).
    return regexp_replace(initcap(spaced), f" (?=\u02bc?{_CASED_LETTER_PATTERN})", "")


def label(text: Column | str) -> Column:
    """Normalise free text by stripping and title-casing it. Inner whitespace is preserved."""
    text = as_column(text)
    # Fast path: most labels are unpadded ASCII words, for which ``initcap`` alone is correct and five times faster.
    return when(text.rlike(_ASCII_WORDS_PATTERN), initcap(text)).otherwise(
        title_case(strip(text))
    )


def is_present(text: Column | str) -> Column:
    """Check that an ID is non-null and, after stripping, neither empty nor ``nan``."""
    return coalesce(~strip(text).isin("", "nan"), lit(False))


def blank_if_missing(col_name: str) -> Column:
    """Replace null and ``nan`` in a string column with an empty string for display."""
    return expr(f"if({col_name} <> 'nan', {col_name}, '')")


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean strictly. Other values return null, including ``yes`` and ``t``, which a cast would accept."""
    is_true = is_one_of(text, (*TRUE_TOKENS, "1"))
    is_false = is_one_of(text, (*FALSE_TOKENS, "0"))
    return when(is_true, True).when(is_false, False)


def parse_integer(text: Column | str) -> Column:
    """Parse an integer, accepting the ``2.0`` format that exports use for integer columns containing nulls."""
    return regexp_replace(text, r"\.0*\z", "").try_cast("bigint")


def first_number(text: Column | str) -> Column:
    """Extract the first unsigned decimal number from free text: ``-1.5 days + 2`` returns 1.5."""
    return regexp_extract(text, r"[0-9]+(\.[0-9]+)?", 0).try_cast("double")


def format_decimal(number: Column) -> Column:
    """Format a double as the shortest round-trip decimal, with a fractional part and no exponent or ``-0``."""

    def to_fixed_point(scientific: Column) -> Column:
        digits = regexp_replace(scientific, r"[-.]|e.*", "")
        point_pos = substring_index(scientific, "e", -1).cast("int") + 1
        padded = concat(
            repeat(lit("0"), 1 - point_pos),
            digits,
            repeat(lit("0"), point_pos + 1 - length(digits)),
        )
        with_point = overlay(padded, lit("."), greatest(point_pos, lit(1)) + 1, 0)
        return concat(when(number < 0, "-").otherwise(""), with_point)

    number_str = number.cast("string")
    # Java's default string is only guaranteed to be the shortest up to 15 digits. Beyond that, try each precision.
    formats = array_literal((f"%.{precision}e" for precision in range(18)), "string")
    candidates = transform(formats, lambda fmt: printf(fmt, number))
    lossless = F.filter(
        candidates, lambda candidate: candidate.cast("double") == number
    )
    is_plain = ~number_str.contains("E") & (length(number_str) <= 16)
    return (
        when(number == 0, "0.0")
        .when(is_plain, number_str)
        .when(~is_plain, transform(lossless, to_fixed_point)[0])
    )


def value_shape(text: Column | str) -> Column:
    """Return a value's format mask: ``hash``, or the text with runs of digits or same-case letters as 9, A or a."""
    mask = text = as_column(text)
    for pattern, symbol in (("[0-9]+", "9"), ("[A-Z]+", "A"), ("[a-z]+", "a")):
        mask = regexp_replace(mask, pattern, symbol)
    return when(text.rlike(HASH_PATTERN), "hash").otherwise(mask)
