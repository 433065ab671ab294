"""Redact personal identifiers and the terms that reveal them, using only built-in Spark functions.

Redacting an address is not enough if a surname in the text co-occurs only with it. Following
Sánchez and Batet (2016), a term's disclosure of a protected entity is their pointwise mutual
information (PMI) divided by the entity's information content, both computed over all documents:

    disclosure = log(N * together / (with_entity * with_term)) / log(N / with_entity)

Disclosure is 1 for a term that never occurs without the entity, and 0 for an independent term.
A term at or above the threshold is generalised to its prefix if the prefix's disclosure is below
the threshold, and removed otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.documents import replace_text
from wakeline.llm.identifiers import find_identifiers, find_candidate_texts
from wakeline.plans.joins import fits_broadcast, skew_safe_join, with_join_hint
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

TERM = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
LETTER = r"[\p{L}\p{M}]"
NON_LETTER = r"[^\p{L}\p{M}]"
GENERALISED_PREFIX_LENGTH = 3
# Texts are rebuilt from chunks of this many characters, since Spark finds an offset by scanning.
CHUNK_SIZE = 1024


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds for deciding whether a term reveals an entity.

    The term must co-occur with the entity in at least ``min_texts`` distinct texts, at any
    distance, and have a disclosure of at least ``max_disclosure``. One text is enough by default,
    because a term that occurs nowhere else uniquely identifies its entity. Increase ``min_texts``
    to avoid redacting rare words.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1


def find_pii_spans(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (start, end, kind, replacement), sorted by start.

    Offsets are zero-based code points, with an exclusive end. Every identifier has a span, even
    where kinds overlap. Revealing words have the kind ``term`` and are marked throughout every text
    that contains their entity, except inside an identifier. Documents without identifiers,
    including those with null or empty text, therefore have no spans.

    Texts are searched in full, regardless of length. Duplicate rows and rows with a null id are
    all counted and returned. Other columns are ignored, and empty input produces empty output.
    """
    with_spans = _with_spans(documents, policy, "doc_id")
    output_spans = transform("spans", lambda span: span.dropFields("covered"))
    return with_spans.select("doc_id", output_spans.alias("spans"))


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact the spans from ``find_pii_spans`` in ``text``, preserving all rows and columns.

    Each identifier is replaced with its kind, e.g. ``[EMAIL]``. Null text stays null, and
    ``n_chars`` is recomputed if present.
    """
    rows = _with_spans(documents, policy, struct("*").alias("row"))
    has_spans = size("spans") > 0
    chunks = regexp_extract_all("row.text", lit(f"(?s).{{1,{CHUNK_SIZE}}}+"), 0)
    rows = rows.withColumn("chunks", when(has_spans, chunks))

    def redact_segment(span: Column) -> Column:
        preceding_text = _slice_text(span.covered, greatest(span.covered, span.start))
        return concat(preceding_text, span.replacement)

    outermost_spans = F.filter("spans", lambda span: span.end > span.covered)
    tail = _slice_text(array_max("spans.end"), size("chunks").cast("long") * CHUNK_SIZE)
    redacted = concat(array_join(transform(outermost_spans, redact_segment), ""), tail)
    return replace_text(rows, when(has_spans, redacted).otherwise(col("row.text")))


def _slice_text(start: Column, end: Column) -> Column:
    first_chunk, last_chunk = (
        floor(offset / CHUNK_SIZE).cast("int") for offset in (start, end)
    )
    chunk_text = array_join(
        F.slice("chunks", first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return chunk_text.substr(
        (start % CHUNK_SIZE + 1).cast("int"), (end - start).cast("int")
    )


def _with_spans(
    documents: DataFrame, policy: RedactionPolicy, keep_col: str | Column
) -> DataFrame:
    """Add ``spans``, computed once per distinct text. ``covered`` is the max end of prior spans."""
    digest = unhex(md5(coalesce("text", lit("")))).alias("digest")
    texts = documents.select(digest, "text")
    with temporary_spools():
        candidates = spool(find_candidate_texts(texts))
        mentions = spool(find_identifiers(candidates))
        placeholder = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
        spans = mentions.select("digest", "start", "end", "kind", placeholder)
        revealing_terms = spool(
            _find_revealing_terms(mentions, candidates, texts, policy)
        )
        spans = spans.unionByName(_find_term_spans(candidates, revealing_terms))

        span_window = Window.partitionBy("digest").orderBy("start", desc("end"), "kind")
        max_prior_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = struct("start", "end", "kind", "replacement", "covered")
        spans_by_text = checkpoint(
            spans.withColumn("covered", zeroifnull(max_prior_end))
            .filter((col("kind") != TERM) | (col("end") > col("covered")))
            .groupBy("digest")
            .agg(sort_array(collect_list(span)).alias("spans"))
        )
    span_count = spans_by_text.agg(F.sum(size("spans") + 1)).first()[0] or 0
    rows = documents.select(keep_col, digest, F.hash("doc_id").alias("spread"))
    rows = skew_safe_join(rows, spans_by_text, ["digest"], "spread", "left", span_count)
    return rows.withColumn("spans", coalesce("spans", array()))


def _find_revealing_terms(
    mentions: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return (``digest``, ``term``) pairs where the term reveals one of the text's entities."""
    text_entities = spool(_find_frequent_entities(mentions, policy))
    terms = spool(_extract_distinct_terms(candidates, "digest"))
    frequencies = spool(
        _compute_document_frequencies(texts, spool(terms.select("term").distinct()))
    )
    information_content = log(texts.count() / col("with_entity"))

    def meets_threshold(joint_count: Column) -> Column:
        pmi = information_content + log(joint_count / col("with_term"))
        return try_divide(pmi, information_content) >= policy.max_disclosure

    pairs = skew_safe_join(
        terms, frequencies, ["term"], "digest", table_rows=frequencies.count()
    )
    pairs = pairs.join(with_join_hint(text_entities, text_entities.count()), "digest")
    # The joint count is at most the smaller frequency, so this never prunes a qualifying pair.
    pairs = spool(pairs.filter(meets_threshold(least("with_term", "with_entity"))))

    counts = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("together"), count("*").alias("texts")
    )
    risky = counts.filter(
        (col("texts") >= policy.min_texts) & meets_threshold(col("together"))
    )
    risky = spool(risky.select("entity", "term"))
    matches = skew_safe_join(
        pairs, risky, ["entity", "term"], "digest", table_rows=risky.count()
    )
    return matches.select("digest", "term").distinct()


def _find_frequent_entities(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each text's entities that meet ``min_texts``, with their document frequencies.

    Entities that occur in exactly the same texts are revealed by the same terms. They are merged
    and keyed by a hash of those texts, so a long list of addresses is joined to its terms once.
    """
    deduped = mentions.select("digest", "copies", "entity").distinct()
    entities = deduped.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
        bit_xor(xxhash64("digest")).alias("holders"),
    )
    entities = spool(entities.filter(col("texts") >= policy.min_texts))
    frequent = skew_safe_join(
        deduped, entities, ["entity"], "digest", table_rows=entities.count()
    )
    merged_entity = col("holders").alias("entity")
    return frequent.select("digest", "copies", merged_entity, "with_entity").distinct()


def _find_term_spans(candidates: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return a span for each word whose full or generalised form is revealing in its text."""
    segments = regexp_extract_all("text", lit(rf"\G{NON_LETTER}*+{LETTER}++"), 0)
    end = F.sum(length("step")).over(Window.partitionBy("digest").orderBy("place"))
    forms = array(
        struct(xxhash64(lower("word")).alias("term"), lit(False).alias("is_general")),
        struct(xxhash64("general").alias("term"), lit(True).alias("is_general")),
    )
    # Repartition before exploding so the window does not have to shuffle individual words.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    words = (
        candidates.repartition(num_partitions, "digest")
        .select("digest", posexplode(segments).alias("place", "step"))
        .select(
            "digest",
            regexp_extract("step", f"{LETTER}+", 0).alias("word"),
            end.alias("end"),
        )
        .withColumn("start", col("end") - length("word"))
        .withColumn("general", _generalise_word(lower("word")))
        .select("digest", "start", "end", "general", inline(forms))
    )
    matches = words.join(
        with_join_hint(revealing_terms, revealing_terms.count()), ["digest", "term"]
    )
    replacement = when(bool_or("is_general"), REDACTION_PLACEHOLDER).otherwise(
        col("general")
    )
    return (
        matches.groupBy("digest", "start", "end", "general")
        .agg(replacement.alias("replacement"), lit(TERM).alias("kind"))
        .drop("general")
    )


def _generalise_word(word: Column) -> Column:
    return concat(substring(word, 1, GENERALISED_PREFIX_LENGTH), lit("*"))


def _extract_distinct_terms(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each text's distinct ``term`` hashes, for both full and generalised words."""
    raw_words = array_distinct(regexp_extract_all("text", lit(f"{LETTER}++"), 0))
    words = texts.select(
        *keep_cols, transform(raw_words, lambda word: lower(word)).alias("words")
    )
    terms = array_union(
        transform("words", lambda word: xxhash64(word)),
        transform("words", lambda word: xxhash64(_generalise_word(word))),
    )
    return words.select(*keep_cols, explode(terms).alias("term"))


def _compute_document_frequencies(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the documents in the corpus that contain each ``term`` in ``vocabulary``."""
    occurrences = _extract_distinct_terms(texts)
    doc_frequency = count("*").alias("with_term")
    if fits_broadcast(vocabulary.count()):
        return (
            occurrences.join(broadcast(vocabulary), "term")
            .groupBy("term")
            .agg(doc_frequency)
        )
    return (
        occurrences.groupBy("term")
        .agg(doc_frequency)
        .join(vocabulary.hint("merge"), "term")
    )
