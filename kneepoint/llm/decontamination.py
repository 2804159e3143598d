"""Detect benchmark items in documents, even when numbers, names or units have been substituted.

Each text is tokenized into two variants. The *literal* variant (``wording``) is its tokens,
ignoring case, whitespace and punctuation. The *template* variant also replaces numbers, names and
units with typed placeholders (``slots``); "Mary Ann" and "one hundred and five" are one placeholder
each. Token windows (n-grams) of both variants are hash-joined with those of the benchmark. Only
DataFrame operations are used.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from kneepoint.execution import materialize, without_broadcast
from kneepoint.functions.sql import array, literal, struct
from kneepoint.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_few,
    select_with_document_key,
)

# Matches a number, a single-character token (kana, ideograph, unit or currency symbol), or a word.
# A trailing space is captured to signal that the next token may continue the same value.
_TOKEN_PATTERN = (
    r"(?:[0-9]++(?:[.,][0-9]++){0,8}|[\u3040-\u9fff%°\p{Sc}]|[\p{L}\p{M}]++) ?+"
)
_CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"
_NUMBER, _UNIT, _NAME = 0, 1, 2

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Number words that may follow digits and may be followed by "and".
_SCALE_WORDS = "hundred thousand million billion dozen".split()
# Units of length, mass, volume, time, money and other measures.
_UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees celsius fahrenheit mph kph watt watts volt volts kb mb gb tb
""".split()
# English words that are capitalised at the start of a sentence and must not be treated as names.
_SENTENCE_STARTERS = """
    after an and at before but by calculate each every find for from given he her his how if in is
    it on she suppose that the their then there these they this to we what when where which who
    why with you
""".split()

_CHUNK_TOKENS = 512
_ITEM_KEY = ["item_id", "item_digest"]
_ITEM_VARIANT_KEY = [*_ITEM_KEY, "is_template", "item_length"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated. Meeting either one is enough.

    Attributes:
        window: Number of consecutive tokens that must match. Shorter items must match in full.
        min_tokens: Minimum number of item tokens covered by matching windows.
        min_share: Minimum fraction of item tokens covered by matching windows. For both
            thresholds, a template placeholder counts as one token.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag each row of ``docs`` that contains an item (``item_id``, ``text``) from ``benchmark``.

    Returns ``doc_id``, ``contaminated`` and ``n_items`` (the number of matched items). For the item
    with the highest coverage (lowest id on ties), it also returns ``item_id``, ``coverage`` (the
    fraction of its tokens matched) and ``reparameterised`` (whether placeholder values differed).

    Windows with substituted values count only if the substitutions are consistent across the whole
    match: a value always maps to the same replacement, and distinct names stay distinct. Windows
    that are mostly placeholders count only within a match that has at least half a window of
    literal words or covers the whole item. Items with no literal words, or shorter than half a
    window, are matched only by their literal variant.

    Null and empty texts never match, on either side. Duplicate documents each get a row, duplicate
    items count once, ids may be null, and other columns are ignored. An empty benchmark marks all
    rows as clean, and an empty corpus returns no rows. A long text's tokens are held in memory once.
    """
    leaks = _find_leaked_items(docs, benchmark, overlap)
    return (
        select_with_document_key(docs, "doc_id")
        .join(leaks, DOCUMENT_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_contamination`, with all columns."""
    keyed_docs = select_with_document_key(docs, "struct(*) AS _row")
    return keyed_docs.join(
        _find_leaked_items(docs, benchmark, overlap), DOCUMENT_KEY, "left_anti"
    ).select("_row.*")


def _find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    index = materialize(_index(benchmark, overlap))
    widths = [width for (width,) in index.select("width").distinct().collect()]
    hits = _match_windows(
        select_with_document_key(docs, "text"),
        index,
        array(map(str, widths or [overlap.window])),
    )
    min_coverage = literal(overlap.min_share)
    matched_items = (
        _find_consistent_matches(hits, overlap)
        .groupBy(*DOCUMENT_KEY, *_ITEM_VARIANT_KEY)
        .agg(
            expr("size(array_distinct(flatten(collect_set(covered)))) AS tokens"),
            expr("any(reparameterised) AS reparameterised"),
        )
        .withColumn("coverage", expr("tokens / item_length"))
        .filter(f"tokens >= {overlap.min_tokens} OR coverage >= {min_coverage}")
    )
    leaks = matched_items.groupBy(*DOCUMENT_KEY).agg(
        expr(f"count(DISTINCT {struct(*_ITEM_KEY)}) AS n_items"),
        expr(
            "min(struct(-coverage AS worse, item_id, coverage, reparameterised)) AS best"
        ),
    )
    return broadcast_if_few(materialize(leaks))


def _match_windows(docs: DataFrame, index: DataFrame, widths: str) -> DataFrame:
    """Join the windows of ``docs`` with the matching windows in ``index``.

    A placeholder-only window would match every table of numbers, so it is looked up only at the
    position implied by another matching window of the same item.
    """

    def extract_windows(texts: DataFrame) -> DataFrame:
        return _explode_windows(_tokenize_variants(texts), widths).select(
            *DOCUMENT_KEY, "key", "at", "values"
        )

    hits = extract_windows(docs).join(
        broadcast_if_few(index.filter("n_slots < width")), "key"
    )
    placeholder_only = index.filter("n_slots = width").drop(
        "item_id", "is_template", "item_length"
    )
    if placeholder_only.isEmpty():
        return hits
    hits = materialize(hits)
    offsets = hits.filter("is_template").selectExpr(
        *DOCUMENT_KEY, *_ITEM_VARIANT_KEY, "at - item_at AS shift"
    )
    expected = offsets.distinct().join(
        without_broadcast(placeholder_only.distinct()), "item_digest"
    )
    expected = materialize(
        expected.selectExpr("* EXCEPT (shift)", "item_at + shift AS at")
    )
    candidate_keys = broadcast_if_few(expected.select(DOCUMENT_KEY).distinct())
    candidate_windows = extract_windows(
        docs.join(candidate_keys, DOCUMENT_KEY, "left_semi")
    )
    return hits.unionByName(
        candidate_windows.join(broadcast_if_few(expected), [*DOCUMENT_KEY, "key", "at"])
    )


def _index(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Index the windows of every item with at least one token, with their placeholder counts."""
    items = benchmark.selectExpr(
        "item_id", "xxhash64(text) AS item_digest", "text"
    ).distinct()
    variants = _tokenize_variants(items).withColumn("item_length", size("symbols"))
    valid_variants = variants.filter(
        f"2 * item_length >= if(is_template, {overlap.window}, 1)"
    )
    return (
        _explode_windows(valid_variants, f"array(least(item_length, {overlap.window}))")
        .withColumnsRenamed({"at": "item_at", "values": "item_values"})
        .withColumn(
            "n_slots",
            expr(f"size(filter(symbols, symbol -> {_is_placeholder('symbol')}))"),
        )
    )


def _tokenize_variants(texts: DataFrame) -> DataFrame:
    """Return a literal and a template row per ``text``, with ``symbols`` to match and their ``values``."""
    token_kind = f"""CASE
        WHEN {_is_digits("token")} OR word IN ({_word_hashes_sql(_NUMBER_WORDS)}) THEN {_NUMBER}
        WHEN word IN ({_word_hashes_sql(_UNIT_WORDS)}) THEN {_UNIT}
        WHEN token RLIKE {literal(_CAPITALISED_PATTERN)} AND word NOT IN ({_word_hashes_sql(_SENTENCE_STARTERS)}) THEN {_NAME}
        ELSE word END"""
    placeholder_tokens = "slice(wording, start + 1, bounds[n + 1] - start)"
    map_symbols = (
        "transform(slice(bounds, 1, size(bounds) - 1), (start, n) -> {})".format
    )
    value_hash = (
        f"if(bounds[n + 1] = start + 1, wording[start], xxhash64({placeholder_tokens}))"
    )
    symbols = map_symbols("kinds[start]")
    values = map_symbols(value_hash)
    merged = struct(is_template="true", symbols=symbols, values=values)
    unmerged = struct(is_template="true", symbols="kinds", values="wording")
    template_variant = f"if(size(bounds) > size(kinds), {unmerged}, {merged})"
    literal_variant = struct(is_template="false", symbols="wording", values="wording")
    tokens = (
        f"regexp_extract_all(replace(text, '-', ' '), {literal(_TOKEN_PATTERN)}, 0)"
    )
    return (
        texts.selectExpr("*", f"{tokens} AS tokens")
        .selectExpr("*", "transform(tokens, t -> xxhash64(upper(rtrim(t)))) AS wording")
        .selectExpr(
            "*", f"zip_with(tokens, wording, (token, word) -> {token_kind}) AS kinds"
        )
        .selectExpr(
            "*",
            f"filter(sequence(0, size(kinds)), i -> NOT {_continues_previous_token()}) AS bounds",
        )
        .selectExpr(
            *texts.drop("text").columns,
            f"inline({array([literal_variant, template_variant])})",
        )
    )


def _continues_previous_token() -> str:
    """Build a SQL predicate for whether token ``i`` continues the preceding name or number."""

    def is_scale_word(pos: str) -> str:
        return f"get(wording, {pos}) IN ({_word_hashes_sql(_SCALE_WORDS)})"

    def is_number_word(pos: str) -> str:
        return f"(get(kinds, {pos}) = {_NUMBER} AND NOT {_is_digits(f'get(tokens, {pos})')})"

    def is_number_connector(pos: str) -> str:
        is_and = f"get(wording, {pos}) = {_word_hashes_sql(['and'])}"
        return f"({is_and} AND {is_scale_word(f'{pos} - 1')} AND {is_number_word(f'{pos} + 1')})"

    continues_number = (
        f"{is_number_word('i')} AND ({is_number_word('i - 1')} OR {is_scale_word('i')})"
    )
    is_continuation = f"""CASE get(kinds, i - 1)
        WHEN {_NAME} THEN get(kinds, i) = {_NAME}
        WHEN {_NUMBER} THEN {continues_number} OR {is_number_connector("i")}
        ELSE {is_number_connector("i - 1")} END"""
    return f"({is_continuation} AND endswith(get(tokens, i - 1), ' ')) <=> true"


def _explode_windows(variants: DataFrame, widths: str) -> DataFrame:
    """Explode variants into sliding windows with ``key``, start ``at``, ``symbols`` and ``values``.

    Variants are first split into overlapping chunks so that no window row carries an entire long text.
    """
    passthrough_cols = variants.drop("symbols", "values").columns
    chunk_length = f"{_CHUNK_TOKENS} + array_max({widths}) - 1"
    slices = {
        name: f"slice({name}, first + 1, {chunk_length})"
        for name in ("symbols", "values")
    }
    chunk_starts = f"sequence(0, size(symbols), {_CHUNK_TOKENS})"
    chunks = f"inline(transform({chunk_starts}, first -> {struct(chunk_at='first', **slices)}))"
    last_start = f"least(size(symbols) - width + 1, {_CHUNK_TOKENS})"
    return (
        variants.selectExpr(*passthrough_cols, chunks)
        .selectExpr("*", f"explode({widths}) AS width")
        .selectExpr(
            "*",
            f"explode(if({last_start} > 0, sequence(1, {last_start}), NULL)) AS start",
        )
        .selectExpr(
            *passthrough_cols,
            "width",
            "chunk_at + start AS at",
            "xxhash64(is_template, slice(symbols, start, width)) AS key",
            "slice(symbols, start, width) AS symbols",
            "slice(values, start, width) AS values",
        )
    )


def _find_consistent_matches(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the item positions ``covered`` by each consistent item-to-document alignment."""
    cells = """transform(symbols, (symbol, i) -> struct(
        item_at + i AS at, symbol AS symbol, item_values[i] AS original, values[i] AS found,
        2 * n_slots > width AS is_vague))"""
    alignments = hits.groupBy(
        *DOCUMENT_KEY, *_ITEM_VARIANT_KEY, expr("at - item_at AS shift")
    ).agg(expr(f"array_distinct(flatten(collect_set({cells}))) AS cells"))

    def count_distinct(array_expr: str, fields: str) -> str:
        return (
            f"size(array_distinct(transform({array_expr}, cell -> xxhash64({fields}))))"
        )

    word_cells = f"filter(cells, cell -> NOT {_is_placeholder('cell.symbol')})"
    is_full_match = f"{count_distinct('cells', 'cell.at')} = item_length"
    is_specific = (
        f"2 * n_words >= {overlap.window} OR (n_words > 0 AND {is_full_match})"
    )
    valid_cells = f"if({is_specific}, cells, filter(cells, cell -> NOT cell.is_vague))"
    value_pair = "cell.original, cell.found"
    name_cells = f"filter(cells, cell -> cell.symbol = {_NAME})"
    is_consistent = (
        f"{count_distinct('slots', value_pair)} = {count_distinct('slots', 'cell.original')}"
        f" AND {count_distinct(name_cells, value_pair)} = {count_distinct(name_cells, 'cell.found')}"
    )
    return (
        alignments.withColumn("n_words", expr(count_distinct(word_cells, "cell.at")))
        .withColumn("cells", expr(valid_cells))
        .withColumn(
            "slots", expr(f"filter(cells, cell -> {_is_placeholder('cell.symbol')})")
        )
        .withColumn("is_consistent", expr(is_consistent))
        .selectExpr(
            *DOCUMENT_KEY,
            *_ITEM_VARIANT_KEY,
            "if(is_consistent, cells.at, array()) AS covered",
            "is_consistent AND exists(slots, s -> s.original != s.found) AS reparameterised",
        )
    )


def _is_digits(token: str) -> str:
    return f"ascii({token}) BETWEEN 48 AND 57"


def _is_placeholder(symbol: str) -> str:
    return f"{symbol} IN ({_NUMBER}, {_UNIT}, {_NAME})"


def _word_hashes_sql(words: Iterable[str]) -> str:
    return ", ".join(f"xxhash64({literal(word.upper())})" for word in words)
