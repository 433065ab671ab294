"""Remove boilerplate lines shared by many sites, using only built-in Spark functions.

A line's site count (``spread``) is the number of distinct sites it appears on, however often each
repeats it. Duplicate texts count towards only one of their sites, since a widely copied document
is not boilerplate. Each task builds a mergeable HyperLogLog sketch of the sites per line hash, so
even a line on every page costs one small row per task. Exact counts are computed only for lines
whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    conv,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.documents import document_key, to_keyed_rows, replace_text
from wakeline.plans.joins import fits_broadcast, skew_safe_join, with_join_hint
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

MIN_SITES = 5
SKETCH_LOG_REGISTERS = 10
# Six standard errors of the HyperLogLog estimate, relative to the count.
SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(1 << SKETCH_LOG_REGISTERS)
WHITESPACE_CHARS = " \t\r"


def remove_boilerplate(
    documents: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from all documents.

    All copies of a text count as a single site, so duplication alone never removes a line.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are always kept. All rows and columns are returned, with ``text`` cleaned and
    ``n_chars`` updated if present. ``count_as`` names a column for the number of lines removed.

    Null text stays null, and text that is all boilerplate becomes empty. Rows with a null site are
    cleaned but do not contribute to site counts. Null ids and duplicate rows are cleaned as usual.
    Texts are never truncated, and empty input produces an empty result.
    """
    with temporary_spools():
        hashed = spool(_hash_lines(documents, site))
        boilerplate = spool(
            _find_boilerplate_lines(spool(_deduplicate_texts(hashed)), min_sites)
        )
        lines = hashed.select(
            "key", posexplode("lines").alias("place", "line")
        ).dropna()
        matches = skew_safe_join(
            lines, boilerplate, ["line"], "key", table_rows=boilerplate.count()
        )
        removals = checkpoint(
            matches.groupBy("key").agg(collect_set("place").alias("places"))
        )
    num_removed = removals.agg(F.sum(size("places"))).first()[0] or 0

    has_boilerplate = col("places").isNotNull()
    rows = to_keyed_rows(documents).join(
        with_join_hint(removals, num_removed), "key", "left"
    )
    rows = rows.withColumn("lines", when(has_boilerplate, split("row.text", "\n")))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "places")
    cleaned = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    count_cols = (
        {count_as: zeroifnull(array_size("places")).cast("long")} if count_as else {}
    )
    return replace_text(
        rows, when(has_boilerplate, cleaned).otherwise(col("row.text")), **count_cols
    )


def _hash_lines(documents: DataFrame, site: str | Column) -> DataFrame:
    """Hash each document's ``site`` and ``lines``, and add a deduplication tie-breaker (``draw``).

    Blank lines hash to null.
    """
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    site_name = (col(site) if isinstance(site, str) else site).cast("string")
    tie_breaker = conv(substring(md5(concat(site_name, "text")), 1, 15), 16, 10).cast(
        "long"
    )
    return documents.select(
        document_key(),
        when(isnotnull(site), xxhash64(site)).alias("site"),
        tie_breaker.alias("draw"),
        transform(trimmed, lambda line: when(line != "", xxhash64(line))).alias(
            "lines"
        ),
    )


def _deduplicate_texts(hashed: DataFrame) -> DataFrame:
    """Return the ``lines`` and one representative ``site`` for each distinct text.

    The site is chosen pseudo-randomly per text. With a fixed ordering, a single mirror could
    represent the pages of all other sites and hide the lines that they share.
    """
    return hashed.groupBy("key.text_hash").agg(
        min_by("site", "draw").alias("site"), first("lines").alias("lines")
    )


def _find_boilerplate_lines(texts: DataFrame, min_sites: int) -> DataFrame:
    """Return the hash of each ``line`` that appears on at least ``min_sites`` sites."""
    occurrences = texts.select("site", explode("lines").alias("line")).dropna()
    approx_site_count = hll_sketch_estimate(
        hll_sketch_agg("site", SKETCH_LOG_REGISTERS)
    )
    margin = max(1, round(SKETCH_ERROR_MARGIN * min_sites))
    estimates = occurrences.groupBy("line").agg(approx_site_count.alias("spread"))
    estimates = spool(estimates.filter(col("spread") >= min_sites - margin))
    above_margin = col("spread") > min_sites + margin

    borderline = estimates.filter(~above_margin).select("line")
    if fits_broadcast(borderline.count()):
        line_sites = occurrences.join(broadcast(borderline), "line").distinct()
    else:
        line_sites = occurrences.distinct().join(borderline.hint("merge"), "line")
    confirmed = line_sites.groupBy("line").count().filter(col("count") >= min_sites)
    return (
        estimates.filter(above_margin)
        .select("line")
        .unionByName(confirmed.select("line"))
    )
