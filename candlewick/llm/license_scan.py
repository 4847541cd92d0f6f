"""Detect licenses by matching digests of canonicalized text.

Texts that are equivalent under the SPDX matching guidelines share one canonical form, which ignores
case, whitespace, punctuation, list markers, copyright lines, the copyright holder's name and
regional spellings. Any other difference is significant, so "not licensed under ..." or a license
with an added clause does not match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.columns import sanitized_text
from candlewick.llm.joins import join_lookup_table
from candlewick.llm.license_catalog import (
    ALL_RIGHTS_RESERVED_ID,
    USAGES,
    built_in_catalog,
)
from candlewick.sources.scratch import materialize

# Equivalent spellings. Overly broad rules are harmless, as they apply to both documents and catalog.
_SPELLINGS = {
    "&": "and",
    "artefact": "artifact",
    "centre": "center",
    "dgement": "dgment",
    "ence": "ense",
    "https": "http",
    "isation": "ization",
    "ise": "ize",
    "ll": "l",
    "logue": "log",
    "our": "or",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
    "yse": "yze",
}

# Match a copyright statement or list marker at the start of a line, after any comment characters.
_COPYRIGHT = r"(?:copyright *(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *\d{4}).*?(?=all rights reserved|$)"
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"
_LINE_PREFIX = rf"(?md)^[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT}|{_LIST_MARKER})"

# Phrases that surround the copyright holder's name, which may be up to 100 characters long.
_HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names of"),
    ("software is provided by", "as is"),
    ("event shall", "be liable"),
)

# Everything except letters, digits, newlines and sentence-ending periods.
_IGNORED_CHARS = r"[^\p{L}\p{N}\n.]+|\.(?=[\p{L}\p{N}])"

# Delimiters for paragraphs, lines, sentences that may span lines, and ones that may lack a period.
_PASSAGE_DELIMITERS = ("\n\n", "\n", r"\.|\n\n", r"[.\n]")


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return ``digest, license, usage`` per canonical text, breaking ties by lowest license id."""
    precomputed_digest = F.col("digest") if "digest" in catalog.columns else F.lit(None)
    entries = catalog.dropna(subset=["license"]).select(
        F.coalesce(precomputed_digest, _digest(_canonicalize(sanitized_text()))).alias(
            "digest"
        ),
        F.struct("license", "usage").alias("entry"),
    )
    non_empty = entries.where(F.col("digest") != _digest(F.lit("")))
    return (
        non_empty.groupBy("digest")
        .agg(F.min("entry").alias("entry"))
        .select("digest", "entry.*")
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, licenses, usage, is_license_text`` for every document.

    A full-text match takes precedence: ``is_license_text`` is true and only that license is
    reported. Otherwise ``licenses`` is the sorted list of licenses matching an entire paragraph,
    line or sentence. ``usage`` is the most restrictive among them, or null if there are none.
    "All rights reserved" is reported only if no license matches, as most copyright lines include it.

    Null and empty texts have no license. Rows sharing a ``doc_id``, including null, produce one
    row. Other columns are ignored, and empty input returns no rows. Texts of any length are scanned
    map-side; only ids and matches are shuffled.
    """
    catalog = built_in_catalog(docs.sparkSession) if catalog is None else catalog
    canonical_text = F.col("outline")
    passages = F.concat(
        F.array(canonical_text),
        *(F.split(canonical_text, delimiter) for delimiter in _PASSAGE_DELIMITERS),
    )
    digests = (
        docs.select("doc_id", _canonicalize(sanitized_text()).alias("outline"))
        .select("doc_id", F.posexplode_outer(passages).alias("at", "passage"))
        .select(
            "doc_id",
            (F.col("at") == 0).alias("is_whole"),
            _digest("passage").alias("digest"),
        )
    )
    matches = join_lookup_table(
        digests, materialize(license_digests(catalog)), ["digest"], "inner"
    )

    strictness = F.nullif(
        F.array_position(F.lit(list(USAGES)), F.col("usage")), F.lit(0)
    )
    strictness = F.coalesce(strictness, F.lit(USAGES.index("unreviewed") + 1))
    match_struct = F.struct(strictness.alias("strictness"), "usage", "license")
    matches_by_doc = (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(F.col("is_whole"), match_struct)).alias("whole"),
            F.collect_set(F.when(~F.col("is_whole"), match_struct)).alias("inside"),
        )
    )
    is_license_text = F.size("whole") > 0
    license_grants = F.filter(
        "inside", lambda match: match.license != ALL_RIGHTS_RESERVED_ID
    )
    passage_matches = F.when(F.size(license_grants) > 0, license_grants).otherwise(
        F.col("inside")
    )
    final_matches = F.when(is_license_text, F.col("whole")).otherwise(passage_matches)
    return matches_by_doc.select(
        "doc_id",
        F.sort_array(F.array_distinct(final_matches["license"])).alias("licenses"),
        F.array_max(final_matches)["usage"].alias("usage"),
        is_license_text.alias("is_license_text"),
    )


def _canonicalize(text: Column) -> Column:
    """Normalize text to its canonical form, preserving line and sentence delimiters."""
    text = F.regexp_replace(F.lower(text), _LINE_PREFIX, "")
    for prefix, suffix in _HOLDER_DELIMITERS:
        holder_pattern = rf"(?s){prefix} .{{1,100}}?\b{suffix}\b".replace(" ", r"\W++")
        text = F.regexp_replace(text, holder_pattern, f"{prefix} the holder {suffix}")
    for variant, replacement in _SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(text, _IGNORED_CHARS, "")


def _digest(canonical_text: Column | str) -> Column:
    return F.sha2(F.replace(F.replace(canonical_text, F.lit("\n")), F.lit(".")), 256)
