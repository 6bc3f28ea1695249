"""Mixing sources of documents to target weights, dealt exactly over output shards.

The words of each source lie end to end, its documents in random order, and are cut
into blocks. A source's target says how many blocks the mixture draws from it. These
quotas are dealt to the output shards by a tree: each node splits its quotas between
two halves of its shards as if it drew blocks from an urn without replacement (a
multivariate hypergeometric draw), so every shard has its exact size and, but for
chance, the mixture's proportions. Each shard then takes blocks of its own and
shuffles their documents. Built from Spark's own functions.

Sources are named collections: one row holds the quotas of all of them at a tree node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlytics.llm.components import stored

WORD_AND_GAP = r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
WHITE_SPACE = " \t\n\x0b\f\r"

# Weights of the sources in code-point order, null last; they repeat when there are more sources.
WEIGHTS = (5, 2, 1)
# A source is read at most this many times.
MAX_PASSES = 3

BLOCK_WORDS = 2048
SHARD_BLOCKS = 2048  # about 4 million words, or 25 MB of text
DOCUMENTS_PER_RUN = 10_000  # documents of a source whose places are summed in one task


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; a null text has none."""
    started = F.ltrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.length(F.regexp_replace(started, WORD_AND_GAP, "w")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sizes`` (source, size) with ``source_no``, ``weight`` and ``target``.

    Targets share the sum of all sizes by weight. None exceeds ``MAX_PASSES`` times its
    source's size: what is left over goes to the others by weight. With the sources in
    order of size per weight the full ones come first, and the share of one unit of
    weight is the largest that any number of full sources gives.
    """
    shares = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1).withColumn(
        "weight", F.get(shares, F.col("source_no") % len(weights)))
    by_fill = Window.orderBy(F.col("size") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("size").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * MAX_PASSES
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    unit = (F.sum("size").over(everything) - full) / open_weight
    return numbered.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everything)).withColumn(
        "target", F.least(F.col("size") * float(MAX_PASSES), F.col("unit") * F.col("weight"))).drop("unit")


def _drawn(urn: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` blocks from an ``urn`` are ``marked`` ones: the hypergeometric value at ``chance``.

    Relative probabilities follow from their ratios, from nine deviations below the
    mean to nine above; the rest has a chance of less than one in 10 ** 17.
    """
    mean = draws * marked / F.greatest(urn, F.lit(1))
    reach = 9 * F.sqrt(mean * (1 - marked / F.greatest(urn, F.lit(1)))) + 9
    low = F.greatest(F.lit(0), draws + marked - urn, F.floor(mean - reach)).cast("long")
    high = F.least(draws, marked, F.ceil(mean + reach)).cast("long")
    steps = F.when(high > low, F.sequence(low, high - 1)).otherwise(F.expr("array()").cast("array<long>"))

    def next_weight(weight: Column, x: Column) -> Column:
        return weight * (marked - x) * (draws - x) / ((x + 1.0) * (urn - marked - draws + x + 1))

    one = F.lit(1.0)
    total = F.aggregate(steps, F.struct(one.alias("w"), one.alias("sum")), lambda s, x: F.struct(
        next_weight(s["w"], x).alias("w"), (s["sum"] + next_weight(s["w"], x)).alias("sum")))["sum"]
    start = F.struct(one.alias("w"), one.alias("sum"), low.alias("value"), (total * chance).alias("goal"))
    return F.aggregate(steps, start, lambda s, x: F.struct(
        next_weight(s["w"], x).alias("w"), (s["sum"] + next_weight(s["w"], x)).alias("sum"),
        F.when(s["sum"] < s["goal"], x + 1).otherwise(s["value"]).alias("value"), s["goal"].alias("goal")))["value"]


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal ``quotas`` (source_no, draws) to shards of equal size: ``(shard, source_no, n)``.

    The same quotas always give the same shards.
    """
    listed = F.transform(F.array_sort(F.collect_list(F.struct("source_no", "draws"))), lambda q: q["draws"])
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
    nodes = quotas.agg(listed.alias("quotas")).select(
        F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), "quotas", total.alias("all"))
    middle = F.floor((F.col("low") + F.col("high")) / 2)
    before = lambda shard: F.floor(F.col("all") * shard / shards)

    def deal(state: Column, quota: Column) -> Column:
        number = F.size(state["taken"])
        chance = F.pmod(F.xxhash64("low", "high", number), F.lit(1 << 52)) / float(1 << 52)
        # A one-element array binds the draw to a name, so it is made once.
        return F.get(F.transform(F.array(_drawn(state["urn"], quota, state["draws"], chance)), lambda n: F.struct(
            (state["urn"] - quota).alias("urn"), (state["draws"] - n).alias("draws"),
            F.concat(state["taken"], F.array(n)).alias("taken"))), F.lit(0))

    for level in range((shards - 1).bit_length()):
        start = F.struct(total.alias("urn"), (before(middle) - before(F.col("low"))).cast("long").alias("draws"),
                         F.expr("array()").cast("array<long>").alias("taken"))
        halves = nodes.withColumn("left", F.when(F.col("high") - F.col("low") > 1, F.aggregate("quotas", start, deal)["taken"]))
        child = lambda low, high, part: F.struct(low.alias("low"), high.alias("high"), part.alias("quotas"))
        both = F.array(child(F.col("low"), middle, F.col("left")),
                       child(middle, F.col("high"), F.zip_with("quotas", "left", lambda q, n: q - n)))
        whole = F.array(child(F.col("low"), F.col("high"), F.col("quotas")))
        nodes = halves.select("all", F.explode(F.when(F.col("left").isNull(), whole).otherwise(both)).alias("node")).select(
            "all", "node.*")
        if level % 8 == 7:  # the tree starts as one row
            nodes = nodes.repartition("low")
    return nodes.select(F.col("low").alias("shard"), F.posexplode("quotas").alias("source_no", "n")).filter("n > 0")


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``, the words of their source before them when its documents are in random order.

    A large source is summed in runs, and the runs are summed on their own.
    """
    chance = F.xxhash64("id", "words")
    runs = rows.withColumn("chance", chance).withColumn(
        "run", F.pmod("chance", F.ceil(F.col("documents") / DOCUMENTS_PER_RUN)))
    sums = runs.groupBy("source_no", "run").agg(F.sum("words").alias("run_words"))
    order = Window.partitionBy("source_no").orderBy("run")
    offsets = stored(sums.select("source_no", "run", (F.sum("run_words").over(order) - F.col("run_words")).alias("offset")),
                     "offsets")
    within = Window.partitionBy("source_no", "run").orderBy("chance", "id", "words").rowsBetween(
        Window.unboundedPreceding, 0)
    return runs.join(offsets, ["source_no", "run"]).withColumn(
        "start", F.col("offset") + F.sum("words").over(within) - F.col("words"))


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
        weights: Sequence[float] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """What a mixture takes from ``docs``: the documents with their source's target, and the pieces taken.

    Documents: ``row`` (a number per input row), ``id``, ``source``, ``size`` in words,
    ``source_size`` and ``target``. Pieces: ``row``, ``id``, ``first_word`` (from 0),
    ``words``, ``shard`` and ``place`` in the shard. A document may be cut where a block
    ends, and comes again when its source is read more than once. Null and empty texts
    have no words and give no piece; rows with a null source form a source; repeated
    rows count each on their own. Without any word there are no pieces.
    """
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source_column}`").alias("source"), count_words(F.col(f"`{text_column}`")).alias("words")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("words").alias("size"), F.count("*").alias("documents"))
    # Blocks of a source differ by a word at most. The last one drawn is cut to meet the target.
    sources = stored(source_targets(sizes, weights).withColumn("blocks", F.ceil(F.col("size") / BLOCK_WORDS)).withColumns({
        "draws": F.when(F.col("size") > 0, F.least(F.ceil(F.col("target") * F.col("blocks") / F.col("size")),
                                                   F.col("blocks") * MAX_PASSES)).otherwise(0).cast("long"),
        "shorter": F.floor(F.col("size") / F.greatest("blocks", F.lit(1))),
        "longer_blocks": F.col("size") % F.greatest("blocks", F.lit(1))}), "sources")
    known = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    documents = known.select("row", "id", "source", F.col("words").alias("size"), F.col("size").alias("source_size"), "target")

    shards = -(-(sources.agg(F.sum("draws")).first()[0] or 0) // SHARD_BLOCKS)
    dealt = split_quotas(sources.select("source_no", "draws"), max(shards, 1))
    upto = Window.partitionBy("source_no").orderBy("shard")
    # Each shard draws the next blocks of every source; a stride over all blocks permutes them.
    draws = dealt.withColumn("first", F.sum("n").over(upto) - F.col("n")).join(
        sources.select("source_no", "size", "target", "blocks", "draws"), "source_no").withColumn(
        "draw", F.explode(F.expr("sequence(first, first + n - 1)")))
    stride = F.when(F.col("blocks") % 1_000_003 != 0, 1_000_003).otherwise(999_983)
    average = F.col("size") / F.col("blocks")
    rest = F.round(F.col("target") - (F.col("draws") - 1) * average).cast("long")
    draws = draws.select("source_no", "shard", "draw", (F.col("draw") * stride % F.col("blocks")).alias("block"),
                         F.when(F.col("draw") == F.col("draws") - 1, rest).alias("rest"))

    longer = F.col("longer_blocks") * (F.col("shorter") + 1)
    block_at = lambda word: F.floor(F.when(word < longer, word / (F.col("shorter") + 1)).otherwise(
        F.col("longer_blocks") + (word - longer) / F.col("shorter")))
    parts = _placed(known.filter("words > 0")).withColumn("end", F.col("start") + F.col("words")).withColumn(
        "block", F.explode(F.sequence(block_at(F.col("start")), block_at(F.col("end") - 1))))
    begin = F.col("block") * F.col("shorter") + F.least("block", "longer_blocks")
    length = F.col("shorter") + F.when(F.col("block") < F.col("longer_blocks"), 1).otherwise(0)
    parts = parts.select("row", "id", "source_no", "block", "start", "end", begin.alias("begin"), length.alias("length"))
    # Spark cannot tell how many draws come out of the few rows of quotas, so they are never broadcast.
    cut = parts.join(draws.hint("merge"), ["source_no", "block"]).withColumns({
        "from": F.greatest("start", "begin"), "to": F.least("end", F.col("begin") + F.least("length", "rest"))})
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("source_no", "draw", "id", "from"), "draw", "row")
    pieces = cut.filter(F.col("to") > F.col("from")).select(
        "row", "id", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("words"),
        "shard", (F.row_number().over(shuffled) - 1).alias("place"))
    return documents, stored(pieces, "mixture")


def piece_texts(docs: DataFrame, pieces: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The mixture as ``(shard, place, id, text)``; ``docs`` must have an id per row. Words are joined by one space."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    wanted = pieces.groupBy("id").agg(F.collect_list(F.struct("shard", "place", "first_word", "words")).alias("taken"))
    return (docs.select(F.col(id_column).alias("id"), words.alias("all_words")).join(wanted, "id")
            .select("id", "all_words", F.explode("taken").alias("p"))
            .select("p.shard", "p.place", "id", F.array_join(F.slice(
                "all_words", (F.col("p.first_word") + 1).cast("int"), F.col("p.words").cast("int")), " ").alias("text")))
