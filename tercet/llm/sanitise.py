"""Information-theoretic sanitisation (Sánchez and Batet, 2016), entirely in built-in expressions.

Masking an address is futile if a word beside it gives the address away. The protected entities are the values that
``personal_data`` finds. An entity in ``n`` of ``N`` documents holds ``log(N / n)`` of information, and a term
discloses as much of it as their pointwise mutual information. A term that discloses too much of any entity is
swapped for a broader one, or removed if that discloses too much as well.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tercet.functions.arrays import let, lookup_sorted
from tercet.llm.corpus import document_key, unique_column_name, to_valid_utf8, settle
from tercet.llm.personal_data import PII_TYPES, detect_pii
from tercet.llm.spans import fields, matches, preceding_max_ends, replace_spans
from tercet.operators.frames import with_column_no_pushdown, union_all
from tercet.operators.joins import skew_safe_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"
SPAN_KINDS = (*(kind.name for kind in PII_TYPES), "term")
# Slack in the bounds that rule pairs out early, so that rounding never rules out one that counts.
TOLERANCE_BITS = 1e-9
# The most hashes that a sieve broadcasts. A fuller sieve passes more rows on to the exact join behind it.
HASH_FILTER_SLOTS = 2**22


def stem(term: Column) -> Column:
    """The broader form of a term: at most half of it and three characters, and then a star."""
    return F.concat(
        F.left(term, F.least(F.shiftright(F.length(term), 1), F.lit(3))), F.lit("*")
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """When a term counts as disclosing an entity, and what it is swapped for.

    Attributes:
        threshold: The share of an entity's information that a term must disclose. At 1 it identifies the entity: it
            occurs in no document without it, so a single stray mention keeps it in clear everywhere. Lower values
            tolerate stray mentions and replace them too, also in documents without personal data.
        min_documents: In how many different texts the two must meet, since one meeting is no evidence of a tie,
            however often it is copied.
        generalise: Gives a lower-case term's broader form, such as its parent in a taxonomy, or null.
    """

    threshold: float = 0.9
    min_documents: int = 2
    generalise: Callable[[Column], Column] = stem


def find_disclosures(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every ``term`` or broader form that gives an ``entity`` (a hash of its value) away, with the evidence."""
    return _compute_disclosures(_select_keyed_texts(docs, id_col, text_col), policy)


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Rewrite every text without its personal data and disclosing terms, and add the spans that were replaced.

    Personal data becomes its kind, such as ``[EMAIL]``. Terms are runs of letters and digits, compared in lower case,
    and a disclosing one is replaced wherever it stands. Spans are structs of ``kind``, ``start``, ``end`` (code points
    of the original text) and ``replacement``, ordered by start and then as in ``SPAN_KINDS``. Spans of different
    kinds may overlap, but a term that lies within personal data has none of its own.

    A term and an entity meet wherever they share a document. Counts cover all documents and are summed in each task
    before they are shuffled. Joins on common terms and entities are salted. Only texts that may change are shuffled.

    A null text stays null and, like an empty one, has no spans. Every row counts as a document, repeated or not, and
    ids may be null. An empty table gives no rows. A column already named ``spans_col`` is replaced.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    replacements = settle(
        _build_replacements(_compute_disclosures(texts, policy), policy)
    )
    occurrences = texts.select(
        "key", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    occurrences = settle(_prefilter_by_hash(occurrences, replacements, "term"))
    entries = F.sort_array(
        F.collect_set(fields(key=F.col("term"), value=F.col("replacement")))
    )
    key, swaps = (
        unique_column_name(docs, f"{spans_col}_{name}") for name in ("key", "swaps")
    )
    per_document = settle(
        skew_safe_join(occurrences, replacements, "term")
        .groupBy("key")
        .agg(entries)
        .toDF(key, swaps)
    )

    keyed = docs.withColumn(key, document_key(id_col, text_col))
    with_terms = _prefilter_by_hash(keyed, per_document, key).join(
        per_document, key, "left"
    )
    joined = union_all(
        [_prefilter_by_hash(keyed, per_document, key, "left_anti"), with_terms]
    )
    marked = joined.withColumn(
        spans_col, let(to_valid_utf8(text_col), lambda text: _spans(text, F.col(swaps)))
    )
    return marked.withColumn(
        text_col, replace_spans(F.make_valid_utf8(text_col), F.col(spans_col))
    ).drop(key, swaps)


def _prefilter_by_hash(
    rows: DataFrame, wanted: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Without shuffling them, the rows whose ``key`` hashes like a wanted one, or with ``left_anti`` all others."""
    slot = F.pmod(F.xxhash64(key), F.lit(HASH_FILTER_SLOTS))
    name = unique_column_name(rows, "slot")
    return rows.join(
        F.broadcast(wanted.select(slot.alias(name)).distinct()),
        slot == F.col(name),
        how,
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        document_key(id_col, text_col).alias("key"),
        to_valid_utf8(text_col).alias("text"),
    )


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)),
        lambda term: F.lower(term),
    )


def _add_broader_terms(terms: Column, policy: RedactionPolicy) -> Column:
    """The distinct terms and broader forms."""
    return let(
        terms,
        lambda own: F.array_union(
            own, F.array_compact(F.transform(own, lambda t: policy.generalise(t)))
        ),
    )


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Each distinct ``text`` with personal data: a unique ``text_no``, its distinct ``entities`` and its ``copies``."""
    entities = F.array_distinct(
        F.transform(detect_pii(F.col("text")), lambda one: F.xxhash64(one.value))
    )
    rows = with_column_no_pushdown(texts, "entities", entities).filter(
        F.size("entities") > 0
    )
    distinct = rows.groupBy("text", "entities").agg(F.count("*").alias("copies"))
    return settle(distinct.withColumn("text_no", F.monotonically_increasing_id()))


def _compute_disclosures(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Pairs are formed only if they would disclose enough by meeting as often as their own counts allow."""
    information = F.log2(texts.count() / F.col("entity_docs"))
    each_term = F.explode(
        _add_broader_terms(_extract_terms(F.col("text")), policy)
    ).alias("term")
    support = F.count("*").alias("support")
    is_supported = F.col("support") >= policy.min_documents

    def disclosed(meetings: Column) -> Column:
        return information + F.log2(meetings / F.col("term_docs"))

    def is_in_reach(meetings: Column) -> Column:
        return disclosed(meetings) >= policy.threshold * information - TOLERANCE_BITS

    mentions = _find_entity_mentions(texts)
    held = mentions.select("text_no", "copies", F.explode("entities").alias("entity"))
    entities = held.groupBy("entity").agg(F.sum("copies").alias("entity_docs"), support)
    held = skew_safe_join(held, entities.filter(is_supported), "entity")
    recurring = settle(
        held.groupBy("text_no").agg(
            F.collect_list(F.struct("entity", "entity_docs")).alias("held")
        )
    )

    terms = texts.select(each_term).groupBy("term").agg(F.count("*").alias("term_docs"))
    terms = settle(terms.filter(F.col("term_docs") >= policy.min_documents))
    # A term too common for a text's most frequent entity is too common for its other entities as well.
    most_frequent = recurring.select(
        "text_no", F.array_max("held.entity_docs").alias("entity_docs")
    )
    met = mentions.join(most_frequent, "text_no").select(
        "text_no", "copies", "entity_docs", each_term
    )
    candidates = settle(
        skew_safe_join(met, terms, "term")
        .filter(is_in_reach(F.col("entity_docs")))
        .drop("entity_docs")
    )

    pairs = skew_safe_join(candidates, recurring, "text_no").select(
        "term", "term_docs", "copies", F.inline("held")
    )
    pairs = pairs.filter(is_in_reach(F.least("entity_docs", "term_docs")))
    counts = F.sum("copies").alias("pair_docs"), support
    evidence = (
        pairs.groupBy("entity", "term", "term_docs", "entity_docs")
        .agg(*counts)
        .filter(is_supported)
    )
    bits = disclosed(F.col("pair_docs"))
    scored = evidence.select("entity", "term", "pair_docs", "term_docs", "entity_docs")
    scored = scored.withColumns({"entity_bits": information, "disclosed_bits": bits})
    return scored.filter((bits > 0) & (bits >= policy.threshold * information))


def _build_replacements(found: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Each disclosing ``term`` and its ``replacement``."""
    terms = settle(found.select("term").distinct())
    unsafe = terms.select(
        F.col("term").alias("broader"), F.lit(REDACTION_PLACEHOLDER).alias("instead")
    )
    judged = skew_safe_join(
        terms.withColumn("broader", policy.generalise(F.col("term"))),
        unsafe,
        "broader",
        "left",
    )
    return judged.select(
        "term",
        F.coalesce("instead", "broader", F.lit(REDACTION_PLACEHOLDER)).alias(
            "replacement"
        ),
    )


def _spans(text: Column, swaps: Column) -> Column:
    """The spans of a text's personal data and of the terms that ``swaps``, which may be null, has entries for."""
    names = F.lit(list(SPAN_KINDS))
    term_kind = F.lit(len(PII_TYPES))

    def masked(one: Column) -> Column:
        return one.withField(
            "value", F.concat(F.lit("["), F.upper(names[one.kind]), F.lit("]"))
        )

    def swapped(one: Column) -> Column:
        replacement = let(F.lower(one.value), lambda term: lookup_sorted(swaps, term))
        return fields(start=one.start, kind=term_kind, end=one.end, value=replacement)

    def named(one: Column, reached: Column) -> Column:
        span = fields(
            kind=names[one.kind], start=one.start, end=one.end, replacement=one.value
        )
        return F.when((one.kind != term_kind) | (one.end > reached), span)

    terms = F.transform(
        matches(F.when(swaps.isNotNull(), text).otherwise(""), TERM_PATTERN), swapped
    )
    found = F.concat(
        F.transform(detect_pii(text), masked),
        F.filter(terms, lambda one: one.value.isNotNull()),
    )
    return let(
        F.sort_array(found),
        lambda spans: F.array_compact(
            F.zip_with(spans, preceding_max_ends(spans), named)
        ),
    )
