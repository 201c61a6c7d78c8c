"""Detect secrets and related credential parts using only built-in SQL functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported wherever they match. Weak patterns are prone to false positives, so they are reported only
if a complementary part occurs nearby in the same scope. A scope is a paragraph or a section of a
configuration file.
"""

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from riskloom.llm.corpus import (
    join_to_documents,
    select_keyed_texts,
    materialize,
    sanitize_text,
)


class SecretPattern(NamedTuple):
    """A regex that ends in its only capture group, which defines the reported span."""

    name: str
    pattern: str
    min_length: int = 1
    needs_sign: bool = True


# Cheap prefilter: most patterns cannot match or be linked unless the text contains one of these.
_PREFILTER_SUBSTRINGS = (":", "=", "AKIA")
_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_WORD_START = "(?<![A-Za-z])"
_LOGIN_NAMES = "user(?:_?name)?|login|uid|(?:client|key|app|account)_?(?:id|name)"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", "([0-9a-f]{24,})", needs_sign=False),
)
WEAK_PATTERNS = (
    SecretPattern(
        "login",
        rf"(?:{_WORD_START}(?i:{_LOGIN_NAMES}){_ASSIGNMENT}"
        r"|://(?=[\w.%-]++:[^\s/@:]++@))([\w.%@-]{2,})",
    ),
    SecretPattern(
        "passphrase",
        rf"(?:{_WORD_START}(?i:pwd|pass(?:wd|word|phrase)?|pin|key|auth){_ASSIGNMENT}"
        r"""|://[\w.%-]++:(?=[^\s/@:]++@))([^\s"'@;,&<>\[\]{}]{4,})""",
    ),
    SecretPattern(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])([\w+/-]++=*)",
    ),
    SecretPattern(
        "endpoint",
        rf"(?:://(?:[^\s/@]++@)?|{_WORD_START}(?i:host(?:name)?|server|endpoint){_ASSIGNMENT})"
        r"([A-Za-z0-9][\w.-]{2,}+(?!://)(?::\d++)?)",
    ),
)
SECRET_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# Match kinds that confirm each other. URLs often contain hashes, so hash-like matches need an
# identifier rather than just an endpoint.
COMPLEMENTS = {
    "access": ("assign", "hex", "passphrase", "opaque", "endpoint"),
    "login": ("assign", "hex", "passphrase", "opaque"),
    "endpoint": ("assign", "passphrase"),
}

_SCOPE_BREAK = SecretPattern("break", r"(\n[\t\r\x20]*+\n|\n(?=\[))")
_SPAN_FIELDS = ("start", "rank", "end", "kind", "scope", "match_start")


def find_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Find strong matches, and weak matches within ``reach`` characters of a complementary one.

    Matches are leftmost and do not overlap within a kind. Returns one row per input row: ``doc_id``
    and ``spans``, sorted by ``start`` and then in ``SECRET_PATTERNS`` order. A span has ``kind``,
    ``start`` and ``end`` (code point offsets, end exclusive, covering only the value of an
    assignment), its ``scope`` index, ``match_start`` (the start of the full match, including an
    assignment's name), and whether it is ``linked`` to another credential part.

    Null or empty text has no spans, and long texts are scanned in full. Each row is evaluated on
    its own text, even if its id is null or duplicated. Other columns are ignored, and empty input
    gives an empty result.
    """
    texts = select_keyed_texts(documents)
    spans = sort_array(collect_list(struct(*_SPAN_FIELDS, "linked")))
    spans = transform(spans, lambda span: span.dropFields("rank"))
    spans_by_key = (
        _find_confirmed_matches(texts, reach).groupBy("key").agg(spans.alias("spans"))
    )
    joined = texts.join(spans_by_key, "key", "left")
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    documents: DataFrame, reach: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans from :func:`find_secrets` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent spans share one mask. Text without spans, including null, is unchanged.
    If present, ``n_chars`` is updated to the length of the redacted text.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*_SPAN_FIELDS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = _find_confirmed_matches(select_keyed_texts(documents), reach)
    matches = matches.withColumn("covered", F.max("end").over(preceding_window))
    gap = struct(coalesce("covered", lit(0)).alias("start"), col("start").alias("end"))
    starts_new_span = col("covered").isNull() | (col("start") > col("covered"))
    redactions = matches.groupBy("key").agg(
        sort_array(collect_list(when(starts_new_span, gap))).alias("gaps"),
        F.max("end").alias("tail"),
    )

    # UTF-32 is fixed-width, so the cost of a slice does not depend on its offset in the text.
    def apply_mask(utf32: Column) -> Column:
        pieces = transform(
            "gaps", lambda g: utf32.substr(4 * g.start + 1, 4 * (g.end - g.start))
        )
        pieces = array_append(pieces, substr(utf32, 4 * col("tail") + 1))
        pieces = transform(
            pieces, lambda piece: concat(lit(codecs.BOM_UTF32_BE), piece)
        )
        return array_join(
            transform(pieces, lambda piece: decode(piece, "UTF-32")), mask
        )

    masked_text = transform(
        array(encode(sanitize_text("row.text"), "UTF-32")), apply_mask
    )[0]
    redacted_row = col("row").withField("text", col("masked"))
    if "n_chars" in documents.columns:
        length = F.length("masked").cast(documents.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    return (
        join_to_documents(documents, materialize(redactions, "cuts"), "left")
        .withColumn("masked", when(col("tail").isNotNull(), masked_text))
        .select(
            when(col("masked").isNull(), col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def _match_lengths(rule: SecretPattern) -> Column:
    """Return, for each match, the lengths of the preceding gap, the full match and its span."""
    text, pattern = col("text"), lit(rule.pattern)
    pieces = {
        "before": split(text, pattern),
        "whole": regexp_extract_all(text, pattern, 0),
        "span": regexp_extract_all(text, pattern, 1),
    }
    lengths = (
        transform(strings, char_length).alias(name) for name, strings in pieces.items()
    )
    passes_prefilter = col("has_sign") if rule.needs_sign else lit(True)
    return when(passes_prefilter & text.rlike(rule.pattern), arrays_zip(*lengths))


def _find_candidate_matches(texts: DataFrame) -> DataFrame:
    """Find all matches with their offsets and scope, excluding weak matches inside strong ones."""
    scans = (
        struct(
            lit(rank).alias("rank"),
            lit(rule.name).alias("kind"),
            _match_lengths(rule).alias("matches"),
        )
        for rank, rule in enumerate([*SECRET_PATTERNS, _SCOPE_BREAK])
    )
    passes_prefilter = greatest(
        *(col("text").contains(substring) for substring in _PREFILTER_SUBSTRINGS)
    )
    running_frame = Window.unboundedPreceding, Window.currentRow
    pattern_window = (
        Window.partitionBy("key", "rank").orderBy("pos").rowsBetween(*running_frame)
    )
    doc_window = (
        Window.partitionBy("key").orderBy("start", "rank").rowsBetween(*running_frame)
    )
    min_length = lit([rule.min_length for rule in (*SECRET_PATTERNS, _SCOPE_BREAK)])[
        col("rank")
    ]
    is_strong = col("rank") < len(STRONG_PATTERNS)
    is_break = col("kind") == _SCOPE_BREAK.name
    return (
        texts.withColumn("has_sign", passes_prefilter)
        .select("key", inline(array(*scans)))
        .select("key", "rank", "kind", posexplode("matches"))
        .select("key", "rank", "kind", "pos", "col.*")
        .distinct()
        .repartition("key")
        .withColumn(
            "end", F.sum(col("before") + col("whole")).over(pattern_window).cast("int")
        )
        .filter(col("span") >= min_length)
        .withColumn("start", col("end") - col("span"))
        .withColumn("match_start", col("end") - col("whole"))
        .withColumn("scope", count_if(is_break).over(doc_window))
        .withColumn(
            "strong_end",
            F.max(when(is_strong, col("end")).otherwise(0)).over(doc_window),
        )
        .filter(is_strong | (~is_break & (col("end") > col("strong_end"))))
        .select("key", *_SPAN_FIELDS)
    )


def _find_confirmed_matches(texts: DataFrame, reach: int) -> DataFrame:
    """Return strong matches, plus any match that an interval join links to a complementary one.

    The join uses bins of ``reach`` characters, so each match is compared only with nearby matches.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    candidates = materialize(_find_candidate_matches(texts), "parts")

    def explode_bins(*offsets: Column) -> DataFrame:
        bins = array_distinct(array(*(floor(offset / reach) for offset in offsets)))
        return candidates.withColumn("stretch", explode(bins))

    start, end = col("start"), col("end")
    left = explode_bins(start - reach, start, end, end + reach).alias("part")
    right = explode_bins(start, end).alias("other")
    kind_pairs = [
        (kind, other) for kind, others in COMPLEMENTS.items() for other in others
    ]
    kind_pairs = [
        " ".join(order) for pair in kind_pairs for order in (pair, reversed(pair))
    ]
    join_conditions = [
        *(
            col(f"part.{name}") == col(f"other.{name}")
            for name in ("key", "scope", "stretch")
        ),
        expr("greatest(other.start - part.end, part.start - other.end)").between(
            0, reach
        ),
        concat_ws(" ", "part.kind", "other.kind").isin(kind_pairs),
    ]
    linked = left.join(right, join_conditions, "left_semi").drop("stretch")
    strong = candidates.filter(col("rank") < len(STRONG_PATTERNS))
    return (
        linked.withColumn("linked", lit(True))
        .unionByName(strong.withColumn("linked", lit(False)))
        .groupBy("key", *_SPAN_FIELDS)
        .agg(F.max("linked").alias("linked"))
    )
