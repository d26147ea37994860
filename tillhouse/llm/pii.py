"""PII detection by bootstrapped contextual extraction, using only DataFrame functions.

Seed entities are matched directly: e-mail and IP addresses, card and phone numbers, and values assigned to a keyword
such as "password". Their surrounding words become context patterns. Patterns and instances form a bipartite graph that
is scored iteratively: patterns by the trusted instances they match, and instances by the trusted patterns that match
them. This detects identifiers with no known format, such as the value after "reach me at".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillhouse.llm.rows import (
    document_key,
    wrap_with_key,
    replace_spans,
    skew_join,
    text_or_empty,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.scratch import Materializer, materialize, temporary_tables

# Base formats, in tie-break order for spans with the same start. The possessive quantifiers and lookbehinds do not
# change what matches; they keep matching linear and avoid stack overflows on long runs of letters or digits.
BASE_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# SECRET marks an identifier assigned to a credential keyword; DISCOVERED, one found through patterns or known values.
SECRET, DISCOVERED = "secret", "id"
PII_KINDS = [*BASE_FORMATS, SECRET, DISCOVERED]

# An alphanumeric token with at least one digit, optionally split into groups by separators.
_IDENTIFIER_PATTERN = r"(?<![\p{L}\p{N}])(?=[A-Za-z_-]{0,32}+[0-9])[A-Za-z0-9]++(?:(?:[-_./]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+"
_MIN_IDENTIFIER_CHARS = 6
_CREDENTIAL_PREFIX_PATTERN = (
    r"""(?:password|passwd|secret|token|api[_ -]?key)["']? ?[:=] ?["']?\z"""
)
_WORD = r"[\p{L}\p{N}]++"
_BETWEEN_WORDS = r"[^\p{L}\p{N}]++"
_BESIDE = r"[^\p{L}\p{N}\n]{0,4}+"
_CONTEXT_CHARS = 80


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and instances during bootstrapping.

    A pattern's confidence is the fraction of its corpus-wide occurrences that are next to trusted instances.
    Occurrences next to ordinary words count as full negatives; those next to identifiers not yet trusted are weighted
    by `doubt`. A pattern needs at least `min_confidence` and `min_support` distinct trusted instances to be accepted.

    An instance gets a pattern's full confidence if at least `min_share` of its mentions match that pattern, and
    proportionally less otherwise. This stops a common date that follows a cue once from being flagged everywhere.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    doubt: float = 0.25
    min_share: float = 1 / 3


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `doc_id` and its PII `spans` (`kind`, `start`, `end`), sorted by start and then kind.

    Offsets are in code points, end exclusive. Base spans are the leftmost, non-overlapping matches of each format that
    pass validation; spans of different base kinds may overlap. Bootstrapping only adds spans outside the base spans.
    `known` can supply additional seeds in a `value` column.

    Null or empty text has no spans. Duplicate rows get the same spans, and their identifiers count as evidence once.
    """
    keys = docs.select(document_key().alias("key"))
    spans = coalesce("spans", array()).alias("spans")
    return keys.join(_find_spans_by_key(docs, known, config), "key", "left").select(
        "key.doc_id", spans
    )


def redact_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null. Documents that
    cannot contain PII bypass the shuffle.
    """
    spans = _find_spans_by_key(docs, known, config, disjoint=True)
    docs_with_spans = wrap_with_key(docs.filter(_may_contain_pii())).join(
        spans, "key", "left"
    )
    text = replace_spans(
        col("doc.text"),
        col("spans"),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    redacted = docs_with_spans.select(
        col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
    return redacted.union(docs.filter(~_may_contain_pii()))


def _may_contain_pii() -> Column:
    """Prefilter on a digit or an at sign, since every base format and identifier contains one."""
    return text_or_empty().rlike("[0-9@]")


def _find_spans_by_key(
    docs: DataFrame,
    known: DataFrame | None,
    config: BootstrapConfig,
    disjoint: bool = False,
) -> DataFrame:
    with temporary_tables(docs.sparkSession) as store:
        mentions = store(_extract_mentions(docs))
        trusted = _bootstrap_trusted_instances(docs, mentions, known, config, store)
        discovered = skew_join(
            mentions.filter("NOT is_seed"), trusted.select("value"), "value"
        )
        spans = mentions.filter("is_seed").unionByName(discovered)
        kind_order = array_position(lit(PII_KINDS), col("kind")).alias("order")
        spans = spans.select("key", "start", kind_order, "end", "kind")
        if disjoint:
            spans = _merge_overlapping_spans(spans)
        sorted_spans = sort_array(collect_list(struct("start", "order", "end", "kind")))
        output_spans = transform(
            sorted_spans,
            lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
        )
        return materialize(spans.groupBy("key").agg(output_spans.alias("spans")))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start", "order")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("detached", col("start") >= previous_max_end)
        .withColumn("stretch", count_if("detached").over(doc_window))
        .groupBy("key", "stretch")
        .agg(
            F.min(struct("start", "order", "kind")).alias("first"),
            F.max("end").alias("end"),
        )
        .select("key", "first.*", "end")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid base matches and the identifiers outside them, each with its span, `patterns` and `is_seed`.

    Spark has no function that returns the offsets of all matches, so they are computed as the cumulative length of the
    matches and the gaps between them. The gaps also provide the context.
    """
    text = col("text")
    formats = {**BASE_FORMATS, DISCOVERED: _IDENTIFIER_PATTERN}

    def extract_segments(kind: str, pattern: str) -> Column:
        values = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern)
        segments = arrays_zip(values.alias("value"), gaps.alias("gap"))
        return struct(
            lit(kind).alias("kind"), when(text.rlike(pattern), segments).alias("pieces")
        )

    segments = (
        docs.filter(_may_contain_pii())
        .select(document_key().alias("key"), text)
        .select(
            "key",
            inline(
                array(
                    *(
                        extract_segments(kind, pattern)
                        for kind, pattern in formats.items()
                    )
                )
            ),
        )
        .select("key", "kind", posexplode("pieces").alias("index", "piece"))
        .selectExpr(
            "key",
            "kind",
            "index",
            "piece.value",
            "length(piece.gap) + length(piece.value) AS advance",
            f"lower(right(piece.gap, {_CONTEXT_CHARS})) AS before",
            f"lower(left(piece.gap, {_CONTEXT_CHARS})) AS after_previous",
        )
        .repartition("key")
        .distinct()
    )
    match_window = Window.partitionBy("key", "kind").orderBy("index")
    matches = (
        segments.withColumns(
            {
                "end": F.sum("advance").over(match_window),
                "after": lead("after_previous").over(match_window),
            }
        )
        .filter(_is_valid_match(col("kind"), col("value")))
        .withColumn("start", col("end") - length("value"))
    )

    is_base = col("kind") != DISCOVERED
    doc_window = Window.partitionBy("key")
    overlaps_previous_base = F.max(when(is_base, col("end"))).over(
        doc_window.orderBy("start")
    ) > col("start")
    overlaps_next_base = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    ) < col("end")
    kind = when(
        ~is_base & col("before").rlike(_CREDENTIAL_PREFIX_PATTERN), SECRET
    ).otherwise(col("kind"))
    return (
        matches.withColumn(
            "hidden",
            ~is_base & (overlaps_previous_base | overlaps_next_base).eqNullSafe(True),
        )
        .filter("NOT hidden")
        .select(
            "key",
            "start",
            "end",
            "value",
            kind.alias("kind"),
            _extract_context_patterns().alias("patterns"),
        )
        .withColumn("is_seed", col("kind") != DISCOVERED)
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return value.isNotNull() & (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .when(kind == DISCOVERED, length(value) >= _MIN_IDENTIFIER_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _extract_context_patterns() -> Column:
    """Extract a mention's context patterns (`side`, `phrase`): the preceding unigram and bigram, and the next bigram."""

    def extract_pattern(side: str, regex: str) -> Column:
        phrase = regexp_replace(regexp_extract(side, regex, 1), _BETWEEN_WORDS, " ")
        return struct(lit(side).alias("side"), phrase.alias("phrase"))

    bigram_regex = _WORD + _BETWEEN_WORDS + _WORD
    patterns = array(
        extract_pattern("before", rf"({_WORD}){_BESIDE}\z"),
        extract_pattern("before", rf"({bigram_regex}){_BESIDE}\z"),
        extract_pattern("after", rf"\A{_BESIDE}({bigram_regex})"),
    )
    return F.filter(patterns, lambda pattern: pattern["phrase"] != "")


def _bootstrap_trusted_instances(
    docs: DataFrame,
    mentions: DataFrame,
    known: DataFrame | None,
    config: BootstrapConfig,
    store: Materializer,
) -> DataFrame:
    """Expand the seeds until an iteration adds no instances, and return each trusted `value` and its `score`."""

    def score_instance(confidence: Column, count_col: str) -> Column:
        share = col(count_col) / col("mentions")
        return (confidence * least(lit(1.0), share / config.min_share)).alias("score")

    def select_trusted(scores: DataFrame) -> DataFrame:
        accepted = scores.filter(col("score") >= config.min_confidence)
        return store(accepted.groupBy("value").agg(F.max("score").alias("score")))

    instances = mentions.groupBy("value").agg(
        count("*").alias("mentions"), count_if("is_seed").alias("as_seed")
    )
    seeds = instances.select("value", score_instance(lit(1.0), "as_seed"))
    trusted = select_trusted(
        seeds if known is None else seeds.union(known.select("value", lit(1.0)))
    )
    edges = store(_build_pattern_edges(docs, mentions, config, store))
    if edges.isEmpty():
        return trusted

    graph = store(skew_join(edges, instances, "value"))
    previous_count = 0
    while (trusted_count := trusted.count()) > previous_count:
        patterns = _select_confident_patterns(graph, trusted, config)
        scores = skew_join(graph, patterns, "pattern").select(
            "value", score_instance(col("confidence"), "together")
        )
        trusted = select_trusted(trusted.union(scores))
        previous_count = trusted_count
    return trusted


def _build_pattern_edges(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig, store: Materializer
) -> DataFrame:
    """Count `pattern`-`value` co-occurrences (`together`) and each pattern's occurrences elsewhere (`ordinary`).

    Patterns that would miss the thresholds even if all their instances were trusted are pruned.
    """
    pairs = mentions.select("value", explode("patterns").alias("pattern"))
    edges = store(pairs.groupBy("pattern", "value").agg(count("*").alias("together")))
    patterns = store(
        edges.groupBy("pattern")
        .agg(count("*").alias("support"), F.sum("together").alias("beside_instances"))
        .filter(col("support") >= config.min_support)
        .withColumn("phrase", col("pattern.phrase"))
    )
    candidate_patterns = (
        patterns.join(
            _count_phrase_occurrences(docs, patterns.select("phrase")), "phrase"
        )
        .filter(col("beside_instances") >= config.min_confidence * (col("uses") + 1))
        .select(
            "pattern",
            greatest(col("uses") - col("beside_instances"), lit(0)).alias("ordinary"),
        )
    )
    return skew_join(edges, candidate_patterns, "pattern")


def _count_phrase_occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the corpus-wide occurrences of each unigram or bigram `phrase`."""
    words = docs.select(split(lower("text"), _BETWEEN_WORDS).alias("words"))
    ngrams = words.select(
        "words", posexplode("words").alias("place", "word")
    ).selectExpr("stack(2, word, concat(word, ' ', get(words, place + 1))) AS phrase")
    return (
        join_lookup(ngrams, phrases.distinct(), "phrase", "inner")
        .groupBy("phrase")
        .agg(count("*").alias("uses"))
    )


def _select_confident_patterns(
    graph: DataFrame, trusted: DataFrame, config: BootstrapConfig
) -> DataFrame:
    trusted_weight = F.sum(col("together") * col("score"))
    untrusted_weight = config.doubt * (F.sum("together") - trusted_weight)
    confidence = trusted_weight / (
        trusted_weight + untrusted_weight + F.max("ordinary") + 1
    )
    return (
        skew_join(graph, trusted, "value", "left")
        .groupBy("pattern")
        .agg(confidence.alias("confidence"), count("score").alias("support"))
        .filter(
            (col("confidence") >= config.min_confidence)
            & (col("support") >= config.min_support)
        )
        .select("pattern", "confidence")
    )
