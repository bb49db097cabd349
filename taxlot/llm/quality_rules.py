"""Keep or reject documents by quality rules with certified cutoffs.

Fixed base rules reject documents that are too short or repeat themselves.
Further rules compare a share (symbols, exclamation marks, repeated words,
repeated lines) with a cutoff. All cutoffs of a stratum are tightened together,
one small step after another in a fixed order. Labelled good documents of the
stratum show how far this is safe: an exact binomial bound on those that any of
the rules rejects must stay within the allowed share. The first unsafe step ends
the search, so its steps need no correction. Two orders are tried, one for texts
where symbols are normal and one for texts where repetition is; the order that
gets further holds. The error probability is divided among the orders and the
strata that have enough labels to pass at all, so all limits hold together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlot.llm.tables import written
from taxlot.llm.text import SPACES, bind, or_empty, words

RULES = ("symbol_share", "exclaim_share", "repeat_share", "dup_line_share")
SYMBOLS = r"[#*$%&|<>]"
STEPS = 20
# Rules in one group are tightened in turns, from STEPS - 1 down to 1, before the next group.
ORDERS = ((RULES[:2], RULES[2:]), (RULES[2:], RULES[:2]))
NEVER = len(RULES) * (STEPS - 1)


def repeated_words(tokens: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text.

    Windows are sorted by hash beside their position, so equal windows are
    neighbours; each repeated one then adds the words that the one before it
    does not cover.
    """
    hashes = F.transform(
        F.when(F.size(tokens) >= 3, F.sequence(F.lit(1), F.size(tokens) - 2)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.element_at(tokens, i + k) for k in range(3)]),
    )

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
            return F.array_sort(F.transform(F.filter(s, same), lambda x: x["i"]))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get(p, i - 1), F.lit(3))))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(bind(bind(ordered, positions), total))

    return bind(hashes, covered)


def measure(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """The counts that the rules use, one thin row per document row."""
    text = or_empty(text_col)
    tokens = words(text_col)
    counted = bind(
        tokens,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    repeated_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return docs.select(
        F.col(id_col),
        F.col(stratum_col).alias("_stratum"),
        counted.alias("_w"),
        repeated_lines.alias("_l"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).alias("_s"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit("")))).alias("_e"),
    ).select(
        id_col,
        "_stratum",
        F.col("_w.n_words").cast("long").alias("n_words"),
        F.col("_w.word_chars").cast("long").alias("word_chars"),
        F.col("_s").cast("long").alias("n_symbols"),
        F.col("_l.dup").cast("long").alias("n_dup_lines"),
        F.col("_w.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("_l.n").cast("long").alias("_n_lines"),
        F.col("_e").cast("long").alias("_exclaims"),
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add each rule's share, from 0 to 1, in steps of 1 / ``STEPS`` rounded up."""
    ratio = {
        "symbol_share": (F.col("n_symbols"), F.col("word_chars")),
        "exclaim_share": (F.col("_exclaims"), F.col("word_chars")),
        "repeat_share": (F.col("n_repeat_words"), F.col("n_words")),
        "dup_line_share": (F.col("n_dup_lines"), F.col("_n_lines")),
    }
    return counts.withColumns(
        {name: F.when(b > 0, F.ceil(a * STEPS / b).cast("int")).otherwise(F.lit(0)) for name, (a, b) in ratio.items()}
    )


def most_rejections(n: Column, share: float, log_error: Column) -> Column:
    """The largest k with P(Binomial(n, share) <= k) at most exp(log_error), or -1.

    Terms and sums are kept as logarithms, so large n do not underflow.
    """
    odds = math.log(share) - math.log1p(-share)
    first = n * F.lit(math.log1p(-share))
    start = F.struct(first.alias("term"), first.alias("sum"), F.when(first <= log_error, 0).otherwise(-1).cast("long").alias("k"))

    def step(a: Column, k: Column) -> Column:
        term = a["term"] + F.log((n - k + 1) / k) + F.lit(odds)
        high, low = F.greatest(a["sum"], term), F.least(a["sum"], term)
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("sum"), F.when(total <= log_error, k).otherwise(a["k"]).cast("long").alias("k"))

    upto = F.floor(n * share).cast("long")
    ks = F.when(upto >= 1, F.sequence(F.lit(1).cast("long"), upto)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(ks, start, step)["k"]


def first_rejection(order: tuple[tuple[str, ...], ...]) -> Column:
    """The place in an order where tightening first rejects a document, or ``NEVER``."""
    places, start = [], 0
    for group in order:
        for i, rule in enumerate(group):
            places.append(F.when(F.col(rule) > 1, start + i + len(group) * (STEPS - F.least(F.col(rule), F.lit(STEPS)))))
        start += len(group) * (STEPS - 1)
    return F.coalesce(F.least(*places), F.lit(NEVER))


def certified_limits(good: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """How far each stratum's cutoffs can be tightened safely, from good documents.

    Returns ``_stratum``, ``_order`` (a position in ``ORDERS``) and ``_end``,
    the first unsafe place in that order; 0 where no place is safe, for example
    with too few labels.
    """
    places = good.select("_stratum", F.posexplode(F.array(*[first_rejection(o) for o in ORDERS])).alias("_order", "_place"))
    bins = places.groupBy("_stratum", "_order", "_place").agg(F.count("*").alias("n"))
    sizes = bins.groupBy("_stratum", "_order").agg(
        F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct(F.col("_place").alias("place"), "n"))).alias("_bins")
    )
    able = F.col("total") * F.lit(math.log1p(-max_false_rejection)) <= F.lit(math.log(error / len(ORDERS)))
    tests = F.greatest(F.sum(able.cast("int")).over(Window.partitionBy()), F.lit(1))
    bounded = sizes.withColumn("_error", F.log(F.lit(error) / tests)).withColumn(
        "_k", most_rejections(F.col("total"), max_false_rejection, F.col("_error"))
    )

    def step(a: Column, x: Column) -> Column:
        rejected = a["rejected"] + x["n"]
        return F.struct(rejected.alias("rejected"), F.when(rejected <= F.col("_k"), F.lit(NEVER)).otherwise(F.least(a["end"], x["place"])).alias("end"))

    start = F.struct(F.lit(0).cast("long").alias("rejected"), F.lit(NEVER).alias("end"))
    end = F.when(F.col("_k") < 0, F.lit(0)).otherwise(F.aggregate("_bins", start, step)["end"])
    best = bounded.select("_stratum", "_order", end.alias("_end")).groupBy("_stratum").agg(F.max(F.struct("_end", (-F.col("_order")).alias("_first"))).alias("_best"))
    return best.select("_stratum", (-F.col("_best._first")).alias("_order"), F.col("_best._end").alias("_end"))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_false_rejection: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``.

    ``labels`` marks good documents with 1 in ``label_col``. With probability
    1 - ``error``, all the further rules together reject at most
    ``max_false_rejection`` of the good documents of every stratum. A stratum
    without enough labels has no further rules. NULL strata are one stratum.
    NULL and empty texts have no words and fail the base rules. Repeated rows
    are judged alike; rows with a NULL id are judged but never learned from.
    """
    counts = written(measure(docs, id_col, text_col, stratum_col), "quality-counts")
    shares = with_shares(counts).withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    good = labels.where(F.col(label_col) == 1).select(id_col).distinct()
    limits = written(
        certified_limits(shares.where(~F.col("base_failed")).join(good, id_col, "left_semi"), max_false_rejection, error), "quality-limits"
    ).withColumnRenamed("_stratum", "_of")
    judged = shares.join(limits, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    place = F.array(*[first_rejection(o) for o in ORDERS])[F.col("_order")]
    rejected = F.coalesce(place < F.col("_end"), F.lit(False))
    return judged.select(
        id_col,
        F.col("_stratum").alias(stratum_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )
