"""Detect credentials in text using regex rules and entropy analysis.

*Rules* match known patterns, such as a value assigned to ``password``. Other secrets are detected
by their high entropy: a window slides over every long run of one character class, and its Shannon
entropy is updated incrementally from the counts of the incoming and outgoing characters. An
allowlist suppresses harmless high-entropy runs.

A scan is a single SQL expression over the text. It needs no Python UDF, shuffle or document id.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.sql import array, let, literal, struct

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, bits: double>>"

# Fixed-point scale for sums of count * log2(count), so sliding accumulates no rounding error.
_UNITS_PER_BIT = 1 << 30


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for a known secret format. Matches are leftmost and non-overlapping.

    Attributes:
        kind: The label for spans found by this rule.
        value: A Java regex, without capturing groups, for the secret itself.
        lead: A Java regex, without capturing groups, for the prefix directly before the secret.
        min_length: The minimum length of the value. Shorter matches are dropped.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and threshold for entropy-based secret detection.

    Attributes:
        kind: The label for spans found with this class.
        alphabet: The characters in the class. Maximal runs of at least ``window`` are candidates.
        window: The size of the sliding window, in characters.
        min_bits: The minimum entropy, in bits per character, at which a window is flagged.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Match values assigned to sensitive names, cloud access key ids, and long hexadecimal tokens.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# More than 90% of random windows in each class reach its threshold.
DEFAULT_CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Allowlist of common false positives: placeholders, sequential characters, subresource integrity
# hashes, UUIDs, and paths or identifiers that consist of words and numbers.
DEFAULT_ALLOWED_PATTERNS = (
    "(?i)example|placeholder|changeme|x{8}",
    "(?i)abcdefgh|01234567|12345678",
    r"\Asha(?:256|384|512)-",
    r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
    r"\A(?:[A-Za-z][a-z]{2,}+|(?:[A-Z]{1,15}|[a-z]{1,2}|v?[0-9]{1,15})(?![A-Za-z0-9])|[/_-])++\z",
)


@dataclass(frozen=True)
class ScanConfig:
    """Configuration for a secret scan.

    Attributes:
        rules: Regex rules for known formats. The allowlists do not apply to their matches.
        classes: Character classes to scan for high-entropy runs.
        allowed_patterns: Java regexes. Entropy candidates that contain a match are ignored.
        allowed_values: Exact values. Entropy candidates that equal one are ignored.
        whole_matches: Whether a rule's span covers the full match, including its ``lead`` prefix.
    """

    rules: Sequence[SecretRule] = DEFAULT_RULES
    classes: Sequence[CharacterClass] = DEFAULT_CHARACTER_CLASSES
    allowed_patterns: Sequence[str] = DEFAULT_ALLOWED_PATTERNS
    allowed_values: Sequence[str] = ()
    whole_matches: bool = False


def find_secrets(docs: DataFrame, config: ScanConfig = ScanConfig()) -> DataFrame:
    """Add a ``secrets`` column to ``docs`` with the spans detected in ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point
    offsets. A rule span covers the value, or the full match if ``whole_matches`` is set. An entropy
    span runs from the candidate's first high-entropy window to its last, and ``bits`` is its
    maximum entropy. Spans are sorted by start, then by the order of their kinds in ``config``.
    Spans of different kinds may overlap.

    Null and empty texts have no spans. Rows are scanned independently, so ids may be null or
    duplicated, and empty input gives empty output. Other columns are preserved, but an existing
    ``secrets`` column is replaced. Texts are never truncated; time and memory are roughly linear
    in text length.
    """
    return docs.withColumn("secrets", expr(_find_secret_spans(config)))


def redact_secrets(
    docs: DataFrame, config: ScanConfig = ScanConfig(), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each span of ``text`` detected by :func:`find_secrets` with ``mask``.

    Overlapping or adjacent spans share one mask. Null texts and all other columns are unchanged.
    """
    # Each span emits the unredacted text, if any, between all earlier spans and its own start.
    clean_segment = (
        "array_join(slice(letters, reach[i] + 1, {end} - reach[i]), '')".format
    )
    masked_segment = f"concat({clean_segment(end='spans[i].start')}, {literal(mask)})"
    segments = f"""transform(reach, (covered, i) -> CASE
        WHEN i = size(spans) THEN {clean_segment(end="size(letters)")}
        WHEN i = 0 OR spans[i].start > covered THEN {masked_segment}
    END)"""
    running_max_end = _prefix_scan("array_prepend(spans.end, 0)", "greatest({}, {})")
    joined = let(
        "letters",
        "split(text, '')",
        let("reach", running_max_end, f"array_join({segments}, '')"),
    )
    redacted = let(
        "spans", _find_secret_spans(config), f"if(size(spans) = 0, text, {joined})"
    )
    return docs.withColumn("text", expr(redacted))


def _find_secret_spans(config: ScanConfig) -> str:
    span_exprs = [_find_rule_spans(rule, config) for rule in config.rules]
    span_exprs += [
        _find_high_entropy_spans(char_class, config) for char_class in config.classes
    ]
    kinds = [literal(detector.kind) for detector in [*config.rules, *config.classes]]
    if not span_exprs:
        raise ValueError("a scan needs a rule or a character class")
    sortable = (
        f"transform({spans}, s -> {struct('s.start', at=str(index), kind=kind, rest='s')})"
        for index, (kind, spans) in enumerate(zip(kinds, span_exprs))
    )
    sorted_spans = f"sort_array(concat({', '.join(sortable)}))"
    spans = (
        f"transform({sorted_spans}, s -> (s.kind, s.start, s.rest.end, s.rest.bits))"
    )
    return f"cast({spans} AS {_SPANS_SCHEMA})"


def _find_rule_spans(rule: SecretRule, config: ScanConfig) -> str:
    length = "m.length" if config.whole_matches else "length(m.value)"
    span = struct(start=f"m.end - {length}", end="m.end", bits="double(NULL)")
    meets_min_length = f"length(m.value) >= {rule.min_length}"
    return f"transform(filter({_find_regex_matches(rule.value, rule.lead)}, m -> {meets_min_length}), m -> {span})"


def _find_high_entropy_spans(char_class: CharacterClass, config: ScanConfig) -> str:
    runs = _find_regex_matches(
        f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    allowlist_checks = [
        f"m.value RLIKE {literal(pattern)}" for pattern in config.allowed_patterns
    ]
    allowlist_checks.append(
        f"m.value IN ({', '.join(map(literal, ['', *config.allowed_values]))})"
    )
    candidates = f"filter({runs}, m -> NOT ({' OR '.join(allowlist_checks)}))"
    codes = f"transform(split(m.value, ''), c -> instr({literal(char_class.alphabet)}, c) - 1)"
    span = let(
        "codes",
        codes,
        _locate_high_entropy_range(char_class, offset="m.end - size(codes)"),
    )
    return f"filter(transform({candidates}, m -> {span}), s -> s.start IS NOT NULL)"


def _locate_high_entropy_range(char_class: CharacterClass, offset: str) -> str:
    """Build SQL for the ``start``, ``end`` and ``bits`` of the high-entropy range in ``codes``.

    All three are null if no window reaches the threshold. A window's entropy is
    ``log2(window) - weight / window``, where *weight* is the sum of ``count * log2(count)`` over
    the alphabet. Each step changes two counts, so only two terms need updating.
    """
    window = char_class.window
    max_entropy = math.log2(char_class.window)
    terms = [round(n * math.log2(n or 1) * _UNITS_PER_BIT) for n in range(window + 1)]
    term_deltas = array(f"{after - before}L" for before, after in zip(terms, terms[1:]))
    max_weight = (
        round((max_entropy - char_class.min_bits) * window * _UNITS_PER_BIT) + window
    )
    outgoing_code = f"get(codes, w.seen - {window})"
    weight_added = f"get({term_deltas}, get(w.counts, code))"
    weight_removed = (
        f"coalesce(get({term_deltas}, get(w.counts, {outgoing_code}) - 1), 0)"
    )
    weight = (
        f"w.weight + if(code <=> {outgoing_code}, 0, {weight_added} - {weight_removed})"
    )
    counts = "transform(w.counts, (n, of) -> n + int(of = code) - int(of <=> gone))"
    is_high_entropy = f"w.seen + 1 >= {window} AND weight <= {max_weight}L"
    next_state = struct(
        seen="w.seen + 1",
        counts=let("gone", outgoing_code, counts),
        weight="weight",
        first=f"coalesce(w.first, if({is_high_entropy}, w.seen + 1 - {window}, NULL))",
        last=f"if({is_high_entropy}, w.seen + 1, w.last)",
        lightest=f"if({is_high_entropy}, least(weight, w.lightest), w.lightest)",
    )
    initial_state = struct(
        seen="0",
        counts=f"array_repeat(0, {len(char_class.alphabet)})",
        weight="0L",
        first="int(NULL)",
        last="int(NULL)",
        lightest="bigint(NULL)",
    )
    span = struct(
        start=f"{offset} + w.first",
        end=f"{offset} + w.last",
        bits=f"{literal(max_entropy)} - w.lightest / {literal(float(window * _UNITS_PER_BIT))}",
    )
    return f"aggregate(codes, {initial_state}, (w, code) -> {let('weight', weight, next_state)}, w -> {span})"


def _find_regex_matches(value_pattern: str, prefix_pattern: str = "") -> str:
    """Build SQL for the ``value``, full ``length`` and ``end`` of each regex match.

    Only texts that contain a match are rescanned to compute the offsets.
    """
    regex_args = (
        f"coalesce(text, ''), {literal(f'(?:{prefix_pattern})({value_pattern})')}"
    )
    gaps = f"slice(split({regex_args}), 1, size(found))"
    lengths = f"transform(regexp_extract_all({regex_args}, 0), whole -> length(whole))"
    ends = _prefix_scan(
        f"zip_with({gaps}, lengths, (a, b) -> length(a) + b)", "{} + {}"
    )
    match = struct(value="found[i]", length="lengths[i]", end="b")
    matches = let("lengths", lengths, f"transform({ends}, (b, i) -> {match})")
    values = f"regexp_extract_all({regex_args}, 1)"
    return let("found", values, f"if(size(found) = 0, array(), {matches})")


def _prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for the inclusive prefix scan of a non-empty array, doubling the stride per step."""
    previous = "coalesce(get(totals, i - shiftleft(1, turn)), 0)"
    next_totals = (
        f"transform(totals, (total, i) -> {combine_template.format('total', previous)})"
    )
    steps = "sequence(0, int(log2(size(singles))))"
    return let(
        "singles",
        values,
        f"aggregate({steps}, singles, (totals, turn) -> {next_totals})",
    )
