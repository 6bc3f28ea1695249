"""Finding and removing personal data, and words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
All words of a text with such an entity are then weighed by how much they tell about it: the
corpus shows how often a word occurs at all and how often in a text with the entity,
and a word that carries nearly all the information needed to name the entity is
removed from every place in the texts that hold it. Built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.llm.components import numbered, stored, text_of

# Kinds in the order in which spans that start together are listed. The patterns take each run of
# characters at once and start only where a run starts, so a long run costs time in proportion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "phone": "+"}  # texts without it are not searched
TERM = "term"
LABELS = [*PATTERNS, TERM]

SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"

WORD = r"\p{L}{4,}+"
# A word is removed when it carries this share of the information that names the entity. Most
# entities occur once, so a single occurrence counts too.
DISCLOSURE = 0.9
# So many texts without the entity are added to those in which a term was seen: among a few texts
# a single sighting proves nothing.
UNSEEN = 0.25

# Texts and arrays are walked in pieces of these sizes, so that the work grows in proportion to them.
PIECE_CHARS = 4096
PIECE_ITEMS = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & _luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of some numbers, all numbers before it joined, starting from 0: their sum or their greatest.

    Spark copies an array for every item it adds. Pieces of ``PIECE_ITEMS`` are therefore
    walked on their own, each from where the pieces before it end.
    """
    zero = F.lit(0)

    def walk(piece: Column, start: Column) -> Column:
        begin = F.struct(start.cast("int").alias("at"), F.expr("array()").cast("array<int>").alias("all"))
        return F.aggregate(piece, begin, lambda seen, v: F.struct(
            join(seen["at"], v).cast("int").alias("at"), F.concat(seen["all"], F.array(seen["at"])).alias("all")))["all"]

    def in_pieces(items: Column) -> Column:
        last = F.greatest(((F.size(items) - 1) / PIECE_ITEMS).cast("int"), zero)
        pieces = F.transform(F.sequence(zero, last), lambda i: F.slice(items, i * PIECE_ITEMS + 1, F.lit(PIECE_ITEMS)))
        ends = lambda piece: F.aggregate(piece, zero, lambda a, v: join(a, v).cast("int"))
        return _bound(pieces, lambda p: F.flatten(F.zip_with(p, walk(F.transform(p, ends), zero), walk)))

    return _bound(values, in_pieces)


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as an array of (start, end, match), offsets in characters.

    The text between matches gives the offsets.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.zip_with(F.split(text, pattern), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def spans(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: p["gap"] + F.length(p["match"]))
        return F.zip_with(pairs, _before(lengths, lambda a, v: a + v), lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + F.length(p["match"])).alias("end"), p["match"].alias("match")))

    # What follows the last match has no match of its own.
    return _bound(F.filter(pairs, lambda p: p["match"].isNotNull()), spans)


def _spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as an array of (start, kind, end, match)."""
    valid = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"]))
    listed = F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(LABELS.index(kind)).alias("kind"), s["end"].alias("end"), s["match"].alias("match")))
    likely = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]")
    return F.when(likely, listed).otherwise(F.expr("array()").cast(SPANS))


def base_spans(text: Column) -> Column:
    """Personal data in a text by pattern: an array of (start, kind, end, match) in order.

    ``kind`` is an index into ``LABELS``. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, kind) for kind in PATTERNS]))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text given in pieces; to find a place in a whole text, Spark walks all before it."""
    first = (start / PIECE_CHARS).cast("int")
    needed = F.slice(pieces, first + 1, ((end - 1) / PIECE_CHARS).cast("int") - first + 1)
    return F.when(end > start, F.substring(F.array_join(needed, ""), start % PIECE_CHARS + 1, end - start)).otherwise("")


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))


def _replaced(text: Column, spans: Column, filler: Callable[[Column, Column], Column]) -> Column:
    """The text with ``filler(span, end of all before it)`` in the place of each of the ordered spans."""
    def rewrite(t: Column) -> Column:
        parts = F.zip_with(t["spans"], _before(F.transform(t["spans"], lambda s: s["end"]), F.greatest),
                           lambda s, at: F.concat(_between(t["pieces"], at, s["start"]), filler(s, at)))
        last = F.array_max(F.transform(t["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), _between(t["pieces"], last, t["chars"]))

    known = F.struct(_pieces(text).alias("pieces"), spans.alias("spans"), F.length(text).alias("chars"))
    return F.when(F.size(spans) > 0, _bound(known, rewrite)).otherwise(text)


def _prose(text: Column, spans: Column) -> Column:
    """The text with a blank for each character of an entity, so that all others keep their place."""
    return _replaced(text, spans, lambda s, at: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["start"])))


def _terms(prose: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(prose, F.lit(WORD), F.lit(0)), F.lower))


def _entities(spans: str) -> Column:
    return F.array_distinct(F.transform(spans, lambda s: F.xxhash64(F.lower(s["match"]))))


def revealing_terms(rows: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """``(text_key, term_spans)``: the places of all words that nearly name an entity of the same text.

    With P over all different texts, the measure is log(P(e, t) / (P(e) P(t))) / -log P(e):
    1 when the term occurs only with the entity, 0 when the two are independent. Every word
    of a text is weighed against every entity in it. Entities that occur in the same texts
    have the same measures, and so have such words; they are weighed once, so that a long
    text full of both does not cost their product. ``rows`` has ``text_key``, the same for
    copies of a text, which count as one, and ``prose`` and ``base_spans``.
    """
    total = rows.select("text_key").distinct().count()
    held = stored(rows.filter(F.size("base_spans") > 0).dropDuplicates(["text_key"]).select(
        "text_key", _entities("base_spans").alias("entities"), _located(F.col("prose"), WORD).alias("words")), "held")
    entities = held.select("text_key", F.explode("entities").alias("entity"))
    entity_texts = stored(entities.groupBy("entity").agg(
        F.count("*").alias("n_entity"), F.bit_xor("text_key").alias("entity_texts")), "entities")
    entities = entities.join(entity_texts, "entity").select("text_key", "n_entity", "entity_texts").distinct()

    def reveals(n_both: Column) -> Column:
        return F.log(n_both * total / (F.col("n_entity") * (F.col("n_term") + UNSEEN))) / F.log(F.lit(total) / F.col("n_entity")) >= threshold

    # A term in more texts than this tells too little about any entity, even the most common one.
    most = total ** (1 - threshold) * (entity_texts.agg(F.max("n_entity")).first()[0] or 0) ** threshold
    counts = (rows.select("text_key", "prose").dropDuplicates(["text_key"]).select(F.explode(_terms(F.col("prose"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("n_term")).filter(F.col("n_term") <= most))
    terms = held.select("text_key", F.explode(F.array_distinct(F.transform("words", lambda w: F.lower(w["match"])))).alias("term"))
    terms = stored(terms.join(counts, "term"), "terms")
    term_texts = stored(terms.groupBy("term").agg(F.bit_xor("text_key").alias("term_texts")), "term_texts")
    terms = stored(terms.join(term_texts, "term"), "terms")

    # They share at most all texts of the rarer one; where that could do, the texts with both are counted.
    pair = ["n_entity", "entity_texts", "n_term", "term_texts"]
    both = stored(terms.select("text_key", "n_term", "term_texts").distinct().join(entities, "text_key")
                  .filter((F.col("n_entity") < total) & reveals(F.least("n_entity", "n_term"))), "pairs")
    revealing = stored(both.groupBy(*pair).agg(F.count("*").alias("n_both")).filter(reveals(F.col("n_both"))).select(*pair), "revealing")
    found = (both.join(revealing, pair).select("text_key", "n_term", "term_texts").distinct()
             .join(terms, ["text_key", "n_term", "term_texts"]).select("text_key", "term"))
    places = held.select("text_key", F.explode("words").alias("w")).withColumn("term", F.lower("w.match"))
    span = F.struct(F.col("w.start").alias("start"), F.lit(LABELS.index(TERM)).alias("kind"), F.col("w.end").alias("end"),
                    F.col("term").alias("match"))
    return places.join(found, ["text_key", "term"]).groupBy("text_key").agg(F.array_sort(F.collect_list(span)).alias("term_spans"))


def _found(docs: DataFrame, text_column: str) -> DataFrame:
    """``(columns, base_spans, term_spans)`` per row of ``docs``, whatever its columns are called."""
    rows = numbered(docs, base_spans(F.col(f"`{text_column}`")).alias("base_spans")).select(
        "row", "columns", text_of(text_column).alias("text"), "base_spans").select(
        "row", "columns", "base_spans", F.xxhash64("text").alias("text_key"), _prose(F.col("text"), F.col("base_spans")).alias("prose"))
    holding = rows.filter(F.size("base_spans") > 0)
    # Stored, the spans can be joined with many copies of one text in several tasks.
    revealed = holding.select("row", "text_key").join(stored(revealing_terms(rows), "term_spans"), "text_key").drop("text_key")
    none = F.expr("array()").cast(SPANS)
    found = holding.join(revealed, "row", "left").select("columns", "base_spans", F.coalesce("term_spans", none).alias("term_spans"))
    return rows.filter(F.size("base_spans") == 0).select("columns", "base_spans", none.alias("term_spans")).union(found)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every row of ``docs`` with ``base_spans`` and ``term_spans``, both arrays of (start, kind, end, match).

    Rows are told apart by a number stored with them, so repeated or null ids do no harm.
    """
    return _found(docs.select(id_column, text_column), text_column).select(
        F.col("columns")[id_column].alias(id_column), "base_spans", "term_spans")


def count_spans(spans: str, kind: str) -> Column:
    """How many of a row's spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == LABELS.index(kind))).cast("long")


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, LABELS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each entity and revealing word replaced by its kind, as in ``[email]``.

    Spans that overlap are replaced together, by the kind of the first. A null text stays null.
    """
    labels = F.array(*[F.lit(f"[{label}]") for label in LABELS])
    text = F.col("columns")[text_column]
    spans = F.array_sort(F.concat("base_spans", "term_spans"))
    clean = _replaced(text, spans, lambda s, at: F.when(s["start"] < at, "").otherwise(F.get(labels, s["kind"])))
    return _found(docs, text_column).select(
        *[clean.alias(c) if c == text_column else F.col("columns")[c].alias(c) for c in docs.columns])
