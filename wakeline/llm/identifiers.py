"""Detect PII (email addresses, IP addresses, card and phone numbers) with Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    count,
    first,
    forall,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# Lookup table for the Luhn check: index d holds the digit sum of 2 * d.
DOUBLED_DIGITS = "0246813579"


def find_candidate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate the (digest, text) rows that match any pattern and count their ``copies``."""
    text = col("text")
    matching = texts.filter(
        text.rlike("[0-9@]") & text.rlike("|".join(PATTERNS.values()))
    )
    return matching.groupBy("digest").agg(
        count("*").alias("copies"), first(text).alias("text")
    )


def find_identifiers(candidates: DataFrame) -> DataFrame:
    """Extract valid identifiers from the output of ``find_candidate_texts``.

    Matches are leftmost and non-overlapping within a kind. A match that fails validation is dropped
    without rescanning its span. Each row has the text's ``digest`` and ``copies``, the ``kind``, a
    hash of the normalised ``entity``, and ``start`` and ``end`` offsets in code points.
    """
    matches = _extract_matches(candidates)
    match_window = Window.partitionBy("digest", "kind").orderBy("ordinal")
    digits = regexp_replace("value", "[^0-9]", "")
    normalised = when(col("kind").isin("card", "phone"), digits).otherwise(
        lower("value")
    )
    return (
        matches.withColumn(
            "end", F.sum(col("skipped") + length("value")).over(match_window)
        )
        .filter(_is_valid_identifier(digits))
        .withColumn("start", col("end") - length("value"))
        .withColumn("entity", xxhash64("kind", normalised))
        .select("digest", "copies", "kind", "entity", "start", "end")
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return one row per regex match, with the length of the gap before it.

    Spark does not return match offsets, but splitting on a pattern gives the text between matches.
    """
    match_columns = {
        kind: regexp_extract_all("text", lit(pattern), 0)
        for kind, pattern in PATTERNS.items()
    }
    match_structs = [
        struct(
            lit(kind).alias("kind"),
            col(kind).alias("values"),
            when(size(kind) > 0, split("text", pattern)).alias("gaps"),
        )
        for kind, pattern in PATTERNS.items()
    ]
    return (
        texts.withColumns(match_columns)
        .select("digest", "copies", inline(array(*match_structs)))
        .select(
            "digest",
            "copies",
            "kind",
            posexplode(arrays_zip("gaps", "values")).alias("ordinal", "match"),
        )
        .filter(col("match.values").isNotNull())
        .select(
            "digest",
            "copies",
            "kind",
            "ordinal",
            col("match.values").alias("value"),
            length("match.gaps").alias("skipped"),
        )
    )


def _is_valid_identifier(digits: Column) -> Column:
    kind = col("kind")
    digit_count = length(digits)
    octets_in_range = forall(
        split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            when(digit_count.between(16, 19), _luhn_sum(digits) % 10 == 0),
        )
        .when(kind == "phone", digit_count.between(8, 15))
        .otherwise(True)
    )


def _luhn_sum(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", DOUBLED_DIGITS)
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
    return aggregate(luhn_values, lit(0), lambda acc, x: acc + x)
