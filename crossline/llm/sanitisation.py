"""Information-theoretic sanitisation (Sanchez and Batet, 2016), in built-in functions only.

The protected entities are the identifiers of :mod:`crossline.llm.identifiers`. Masking them is not
enough, since a name or a street beside an address can give its owner away. With probabilities taken as
shares of all documents, a term ``t`` discloses this part of an entity ``c``::

    disclosure = PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

It is 0 for an unrelated term, and 1 for one that never occurs without the entity. A term that reaches
the threshold for any entity is rewritten in every document, also where the entity itself is absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.llm.corpus import deduplicate_by_id, filter_documents, materialise
from crossline.llm.identifiers import find_identifiers
from crossline.llm.text_columns import find_matches, replace_spans
from crossline.operators.skew import lookup_join

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_STEM_SUFFIX = "*"


@dataclass(frozen=True)
class DisclosureSettings:
    """When a term gives an entity away.

    They occur together if one document holds both, however far apart, and that must be so in
    ``min_documents`` documents to count. A term at or above ``threshold`` is generalised to its first
    ``stem_chars`` characters if that stem stays below the threshold, and removed otherwise.
    """

    threshold: float = 0.98
    min_documents: int = 2
    stem_chars: int = 3


def sanitise(
    docs: DataFrame,
    *carried: str,
    disclosure: DisclosureSettings = DisclosureSettings(),
) -> DataFrame:
    """``doc_id``, the rewritten ``text``, the ``carried`` columns and ``spans``, for every document.

    ``spans`` lists ``start, end, kind, replacement`` by code points of the original text. An identifier
    becomes a placeholder such as ``[EMAIL]``, and a disclosing term its stem, such as ``mar*``, or
    ``[REMOVED]``.

    A null or empty text has no spans and stays as it is. A very long text is searched whole. Spans
    with equal starts are ordered by end and kind. Equal texts count as separate documents. An empty
    table gives no rows. Null and repeated ids and extra columns follow :mod:`crossline.llm.corpus`; a
    carried column named ``spans`` is replaced.
    """
    rows = deduplicate_by_id(docs, *carried)
    masked = _mask_identifiers(rows.select("doc_id", "text"))
    risky = materialise(
        _find_disclosing_terms(masked, rows.count(), disclosure), "risky-terms"
    )
    terms = masked.select(
        "doc_id", F.explode(_extract_terms(F.col("masked"))).alias("term")
    )
    exposed = lookup_join(
        terms.select("doc_id", F.xxhash64("term").alias("key")),
        risky,
        ["key"],
        "doc_id",
    )
    verdicts = F.map_from_entries(
        F.collect_set(F.struct("key", "has_safe_stem"))
    ).alias("verdicts")
    per_document = materialise(exposed.groupBy("doc_id").agg(verdicts), "exposed")

    placeholders = F.transform(
        "identifiers",
        lambda found: _span_struct(
            found, found["kind"], F.format_string("[%S]", found["kind"])
        ),
    )
    rewritten = replace_spans(
        F.col("text"), F.col("spans"), lambda span, _: span["replacement"]
    )
    judged = rows.select("doc_id", F.struct("*").alias("row")).join(
        per_document, "doc_id", "left"
    )
    return (
        _mask_identifiers(judged.withColumn("text", F.col("row.text")))
        .withColumn(
            "spans", F.sort_array(F.concat(placeholders, _find_term_spans(disclosure)))
        )
        .select(
            F.col("row")
            .withField("text", rewritten)
            .withField("spans", F.col("spans"))
            .alias("row")
        )
        .select("row.*")
    )


def _mask_identifiers(texts: DataFrame) -> DataFrame:
    """Add the ``identifiers``, and the text with spaces in their place as ``masked``."""
    blanked = replace_spans(
        F.col("text"), F.col("identifiers"), lambda _, size: F.repeat(F.lit(" "), size)
    )
    return texts.withColumn("identifiers", find_identifiers(F.col("text"))).withColumn(
        "masked", blanked
    )


def _find_disclosing_terms(
    masked: DataFrame, documents: int, disclosure: DisclosureSettings
) -> DataFrame:
    """``key, has_safe_stem``: the hash of each term that discloses some entity.

    Stems are judged like terms. A stem is taken to be only as frequent as its most frequent term,
    which can overstate what it discloses but never understates it.
    """
    counted = (
        masked.select(F.explode(_extract_terms(F.col("masked"))).alias("term"))
        .groupBy("term")
        .count()
    )
    frequencies = (
        counted.select(
            F.explode(F.array("term", _stem(F.col("term"), disclosure))).alias("term"),
            "count",
        )
        .groupBy("term")
        .agg(F.max("count").alias("with_term"))
    )
    together = _count_cooccurrences(
        materialise(_extract_mentions(masked, disclosure), "mentions"),
        frequencies,
        documents,
        disclosure,
    )
    discloses = _discloses_entity(F.col("with_both"), documents, disclosure)
    hashes = F.xxhash64("term").alias("key"), F.xxhash64(
        _stem(F.col("term"), disclosure)
    ).alias("stem")
    risky = materialise(
        together.where(discloses).select(*hashes).distinct(), "disclosing"
    )
    stems = risky.select(F.col("key").alias("stem"), F.lit(True).alias("is_risky"))
    judged = lookup_join(risky, stems, ["stem"], spread_by="key", how="left")
    return judged.select("key", F.col("is_risky").isNull().alias("has_safe_stem"))


def _discloses_entity(
    with_both: Column, documents: int, disclosure: DisclosureSettings
) -> Column:
    """Whether a term in ``with_term`` documents gives away an entity in ``with_entity`` documents."""
    information = F.log(F.lit(documents) / F.col("with_entity"))
    mutual_information = information + F.log(with_both / F.col("with_term"))
    return F.try_divide(mutual_information, information) >= disclosure.threshold


def _extract_mentions(masked: DataFrame, disclosure: DisclosureSettings) -> DataFrame:
    """``doc_id, entities, terms``: each document that has an identifier, with all its terms and their stems."""
    with_stems = F.flatten(
        F.transform(
            _extract_terms(F.col("masked")),
            lambda term: F.array(term, _stem(term, disclosure)),
        )
    )
    described = F.struct(
        F.array_distinct("identifiers.entity").alias("entities"),
        F.array_distinct(with_stems).alias("terms"),
    )
    return masked.select(
        "doc_id", F.inline(F.when(F.size("identifiers") > 0, F.array(described)))
    )


def _count_cooccurrences(
    mentions: DataFrame,
    frequencies: DataFrame,
    documents: int,
    disclosure: DisclosureSettings,
) -> DataFrame:
    """``entity, term, with_entity, with_term, with_both``, all counted in whole documents.

    A pair is not counted if the term is too frequent to disclose the entity even in all its documents.
    """
    holders = materialise(_build_entity_postings(mentions, disclosure), "holders")
    terms = filter_documents(mentions, holders).select(
        "doc_id", F.explode("terms").alias("term")
    )
    needed = materialise(
        frequencies.join(terms.select("term").distinct(), "term"), "frequencies"
    )
    return (
        lookup_join(
            lookup_join(terms, needed, ["term"], "doc_id"), holders, ["doc_id"], "term"
        )
        .where(_discloses_entity(F.col("with_entity"), documents, disclosure))
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.count("*").alias("with_both"))
        .where(F.col("with_both") >= disclosure.min_documents)
    )


def _build_entity_postings(
    mentions: DataFrame, disclosure: DisclosureSettings
) -> DataFrame:
    """``doc_id, entity, with_entity`` for the entities that occur in enough documents.

    Entities with the same documents, as in a copied directory, meet the same terms, so one stands for all.
    """
    held = mentions.select("doc_id", F.explode("entities").alias("entity"))
    entities = (
        held.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.sum(F.xxhash64("doc_id").cast("decimal(28)")).alias("digest"),
        )
        .where(F.col("with_entity") >= disclosure.min_documents)
        .groupBy("with_entity", "digest")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(
        held, materialise(entities.drop("digest"), "entities"), ["entity"], "doc_id"
    )


def _find_term_spans(disclosure: DisclosureSettings) -> Column:
    """The spans of the terms that a document's ``verdicts`` list."""

    def verdict(match: Column) -> Column:
        return F.try_element_at("verdicts", F.xxhash64(F.lower(match["value"])))

    def rewrite(match: Column) -> Column:
        generalised = verdict(match) & (
            F.length(match["value"]) > disclosure.stem_chars
        )
        replacement = F.when(generalised, _stem(match["value"], disclosure)).otherwise(
            REMOVED
        )
        return _span_struct(match, F.lit(TERM_KIND), replacement)

    matches = F.filter(
        find_matches(F.col("masked"), _TERM_PATTERN),
        lambda match: verdict(match).isNotNull(),
    )
    return F.when(
        F.col("verdicts").isNotNull(), F.transform(matches, rewrite)
    ).otherwise(F.array())


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _stem(term: Column, disclosure: DisclosureSettings) -> Column:
    return F.concat(F.substring(term, 1, disclosure.stem_chars), F.lit(_STEM_SUFFIX))


def _span_struct(place: Column, kind: Column, replacement: Column) -> Column:
    bounds = place["start"].alias("start"), place["end"].alias("end")
    return F.struct(*bounds, kind.alias("kind"), replacement.alias("replacement"))
