"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one failure bit per rule, so a policy (the set of rules that reject) can be
changed, versioned or ablated later by bit arithmetic, without reading the texts
again. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Bit i of ``failed_rules`` belongs to the i-th rule. New rules go to the end, so stored ledgers stay valid.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# Policies by version: the rules that reject a document.
POLICIES = {
    "length_and_repetition": ["too_few_words", "repeated_words"],
    "standard": list(RULES),
}


def rule_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    Sorting (hash, position) pairs brings equal windows together, so the work
    stays n log n for a text that repeats one phrase a million times.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(pairs: Column) -> Column:
        twins = F.filter(pairs, lambda p, k: (F.get(pairs, k - 1)["h"] == p["h"]) | (F.get(pairs, k + 1)["h"] == p["h"]))
        starts = F.array_sort(F.transform(twins, lambda p: p["i"]))
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, lambda seen, i: F.struct(
            (seen["words"] + i + WINDOW - F.greatest(i, seen["end"])).alias("words"), (i + WINDOW).alias("end")))["words"]

    # A one-element array binds the sorted pairs to a name, so they are sorted once.
    return F.get(F.transform(F.array(pairs), covered), F.lit(0))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of measurements per document row: the id and ``MEASURES``.

    A null text has no words and no lines. Repeated rows are measured each on
    their own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(
        F.col(id_column), text.alias("_text"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("_lines"))
    n = F.size("_words")
    window = lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    hashed = words.select(
        id_column,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1), window)).alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return hashed.select(
        id_column, *MEASURES[:-1],
        F.when(repeats, _repeated_words(F.col("_windows"))).otherwise(0).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of each document with ``failed_rules``, one bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, id_column, text_column).withColumn("failed_rules", failed.cast("long"))


def passes(policy: str = "standard") -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str = "standard") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its distinct bit patterns, of which there are
    at most two to the number of rules, so no text and no document row moves.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])))
    patterns = rows.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    counted = patterns.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    return counted.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"))


def keep_good(docs: DataFrame, policy: str = "standard", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with all their columns.

    The verdict is taken within each row, so repeated or null identifiers make no difference.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = ledger(docs.select(row.alias("_row"), F.col(text_column).alias("_content")), "_row", "_content")
    # Numbering the rows that pass keeps Spark from copying every measurement into the filter, once per use.
    numbered = judged.withColumn("_number", F.when(passes(policy), F.monotonically_increasing_id()))
    return numbered.filter("_number IS NOT NULL").select("_row.*")
