"""Scan texts for credentials using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong*
(high-confidence) matches are always reported. *Weak* matches, such as a URL or a random-looking
string, are common in harmless text. An interval join links nearby matches within a paragraph, and
a weak match is reported only if it is linked to one with a complementary role.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.documents import DOC_KEY, doc_id_from_key, select_keyed_texts
from logmill.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule whose leftmost, non-overlapping matches are candidates of one ``kind``.

    The candidate is capture group ``group``, which must extend to the end of the match and have at
    least ``min_chars`` characters. ``clues`` is an optional substring prefilter: every match must
    contain one of them, so the regex can be skipped for texts that contain none.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_chars: int = 1
    clues: tuple[str, ...] = ()


def _build_assignment_detector(
    kind: str, role: str, key_pattern: str, value_chars: str, **kwargs
) -> Detector:
    pattern = rf"""(?i:{key_pattern})["']? *[:=] *["']?({value_chars}+)"""
    return Detector(kind, role, pattern, group=1, clues=(":", "="), **kwargs)


_VALUE = "[A-Za-z0-9+/_.=-]"
_BASE64 = "[A-Za-z0-9+/]"
# Patterns for provider-issued credential formats and for credentials in application config.
DETECTORS = (
    _build_assignment_detector(
        "assign",
        "secret",
        "password|passwd|secret|token|api_?key",
        _VALUE,
        strong=True,
        min_chars=8,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{12,}", strong=True, clues=("AKIA",)),
    Detector("hex", "secret", "[0-9a-f]{32,}", strong=True),
    _build_assignment_detector(
        "passphrase",
        "secret",
        r"password|passwd|passphrase|pwd|(?<![a-z])pass|(?:secret|access|private|account)[_-]?key",
        r"""[^\s"',;]""",
        min_chars=4,
    ),
    Detector(
        "url_password",
        "secret",
        r"://[^\s:/@]+:([^\s/@]+)(?=@)",
        group=1,
        clues=("://",),
    ),
    Detector(
        "random_key",
        "secret",
        f"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*?[0-9])(?={_BASE64}*?[a-z])"
        f"(?={_BASE64}*?[A-Z]){_BASE64}++={{0,2}}",
    ),
    Detector("session_id", "identifier", "ASIA[A-Z0-9]{16}", clues=("ASIA",)),
    _build_assignment_detector(
        "account",
        "identifier",
        r"(?<![a-z])(?:user(?:_?name)?|uid|login|(?:user|client|app|account|key)[_-]?id)",
        "[A-Za-z0-9@_.-]",
        min_chars=2,
    ),
    Detector(
        "url",
        "endpoint",
        r"://(?:[^\s/@]++@)?([A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?)",
        group=1,
        clues=("://",),
    ),
    _build_assignment_detector(
        "host",
        "endpoint",
        "(?<![a-z])(?:host(?:name)?|server|endpoint)",
        "[A-Za-z0-9.:/-]",
    ),
)
_SCOPE_END = Detector("scope_end", "none", r"\n[ \t\r]*+\n", clues=("\n",))


def find_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``role``, ``start``, ``end``, ``strong``,
    ``linked``, ``doc_key`` and ``match_start``.

    ``start`` is the offset of the captured value. ``match_start`` is the offset of the full match,
    which for an assignment begins at the key name.

    Offsets are in code points, and ends are exclusive. A secret and an identifier or endpoint are
    linked to each other if they don't overlap, have no blank line between them, and are at most
    ``max_gap`` characters apart. A weak match that overlaps a strong one with the same role is
    dropped. Null and empty texts have no findings, and duplicate rows are reported once.
    """
    candidates = materialize(
        _find_candidates(select_keyed_texts(docs)), "credential-parts"
    )
    columns = "kind", "role", "start", "end", "strong", "linked", DOC_KEY, "match_start"
    return (
        _link_complementary_parts(candidates, max_gap)
        .filter(F.col("strong") | (F.col("linked") & ~F.col("covered")))
        .select(doc_id_from_key(), *columns)
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return every detector's matches with their offsets and paragraph index (``scope``).

    Spark can't list match offsets, so they are computed as a running sum of match and gap lengths.
    The windows are partitioned by document, and the text itself is never shuffled.
    """
    matches = texts.select(
        DOC_KEY, "text", *[_extract_matches(d).alias(d.kind) for d in DETECTORS]
    )
    has_candidates = reduce(
        or_, [F.size(d.kind) > 0 for d in DETECTORS if d.role == "secret"]
    )
    has_candidates |= reduce(or_, [F.size(d.kind) > 0 for d in DETECTORS if d.strong])
    relative_offsets = [
        _relative_match_offsets(detector, F.col(detector.kind))
        for detector in DETECTORS
    ]
    relative_offsets.append(
        _relative_match_offsets(_SCOPE_END, _extract_matches(_SCOPE_END))
    )

    kind_window = Window.partitionBy(DOC_KEY, "kind").orderBy("number")
    doc_window = Window.partitionBy(DOC_KEY).orderBy("end")
    return (
        matches.select(
            DOC_KEY, F.inline(F.when(has_candidates, F.concat(*relative_offsets)))
        )
        .repartition(DOC_KEY)
        .distinct()
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn(
            "scope", F.count_if(F.col("kind") == _SCOPE_END.kind).over(doc_window)
        )
        .filter(F.col("is_long_enough") & (F.col("kind") != _SCOPE_END.kind))
        .withColumn("start", F.col("end") - F.col("chars"))
        .withColumn("match_start", F.col("end") - F.col("match_chars"))
        .select(
            DOC_KEY, "scope", "kind", "role", "strong", "match_start", "start", "end"
        )
    )


def _extract_matches(detector: Detector) -> Column:
    matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    if not detector.clues:
        return matches
    passes_prefilter = reduce(
        or_, [F.col("text").contains(keyword) for keyword in detector.clues]
    )
    return F.when(passes_prefilter, matches).otherwise(F.array())


def _relative_match_offsets(detector: Detector, matches: Column) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.slice(F.split("text", pattern), 1, F.size(matches)).alias("gap"),
        matches.alias("match"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.strong).alias("strong"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_chars"),
            F.length(segment["value"]).alias("chars"),
            (F.length(segment["value"]) >= detector.min_chars).alias("is_long_enough"),
        )

    return F.when(
        F.size(matches) > 0, F.transform(segments, build_match_struct)
    ).otherwise(F.array())


def _link_complementary_parts(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Flag candidates that are ``linked`` to a complementary match or ``covered`` by a strong one.

    Offsets are bucketed into bins of ``max_gap + 1`` characters, and the bin is part of the join
    key. This keeps the cost linear in the number of candidates, even for a dump of a million
    credentials.
    """

    def explode_bins(margin: int) -> DataFrame:
        start = F.col("start") - margin
        end = F.col("end") + margin
        bins = F.sequence(F.floor(start / (max_gap + 1)), F.floor(end / (max_gap + 1)))
        return candidates.withColumn("cell", F.explode(bins))

    join_keys = [DOC_KEY, "scope", "cell"]
    other_struct = F.struct("role", "strong", "start", "end")
    other_candidates = explode_bins(max_gap).select(
        *join_keys, other_struct.alias("other")
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complementary = (F.col("role") == "secret") != (F.col("other.role") == "secret")
    is_strong_same_role = F.col("other.strong") & (F.col("other.role") == F.col("role"))
    return (
        explode_bins(0)
        .join(other_candidates, join_keys)
        .groupBy(*candidates.columns)
        .agg(
            F.bool_or(is_complementary & gap.between(0, max_gap)).alias("linked"),
            F.bool_or(is_strong_same_role & (gap < 0)).alias("covered"),
        )
    )
