"""Remove passages that repeat across or within documents, sentence by sentence.

Every run of consecutive sentences is hashed. A run found at several places
keeps its first one, by document id and position; sentences that any other
copy covers are removed. Only hashes and positions are shuffled, and only
repeated runs are followed further. Passages of over 50 words that do not hold
such a run, for example one long sentence, are then removed word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.llm.long_copies import drop_long_copies
from taxlot.llm.tables import attach, put_back, set_apart, written
from taxlot.llm.text import SPACE_RUN, SPACES, bind, lower_ascii, or_empty, row_keys
from taxlot.operators.relational import hot_keys, join_hot_keys

# A sentence ends with its white space after . ! or ?, or at a line's end.
# Both need white space before and a word after, so that is tested first.
SENTENCE_END = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])(?:(?<=\n)|(?<=[.!?][\x20\x09-\x0D]{1,4}))"


def _spans(sentences: Column, run: int, min_words: int) -> Column:
    """Position and hashes of each run of sentences with enough words."""
    keyed = F.transform(
        sentences,
        lambda s: F.struct(
            F.xxhash64(lower_ascii(F.btrim(s, F.lit(SPACES)))).alias("h"),
            F.size(F.split(F.btrim(s, F.lit(SPACES)), SPACE_RUN)).alias("n"),
        ),
    )

    def runs(k: Column) -> Column:
        def one(i: Column) -> Column:
            parts = [F.get(k, i + j) for j in range(run)]
            n = sum((F.coalesce(p["n"], F.lit(0)) for p in parts[1:]), parts[0]["n"])
            hashes = [p["h"] for p in parts]
            return F.struct(i.alias("pos"), n.alias("n"), F.xxhash64(*hashes).alias("h1"), F.xxhash64(F.lit("run"), *hashes).alias("h2"))

        return F.filter(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(k) - run, F.lit(0))), one), lambda x: x["n"] >= min_words
        )

    return bind(keyed, runs)


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    run: int = 2,
    min_words: int = 8,
) -> DataFrame:
    """Remove every sentence covered by a later copy of a run of ``run`` sentences.

    Runs with fewer than ``min_words`` words are no evidence of copying. A text
    with fewer sentences is one run. Sentences compare without outer white
    space and with A-Z in lower case; what stays is unchanged, white space
    included. All columns are kept; ``_sentences``, ``_repeated`` (sentences in
    repeated runs, first ones included), ``_removed`` and ``_cut_words`` (words of
    longer passages, removed from what the sentences left) are added. NULL
    becomes an empty text. Rows equal in id and text are one document and end
    up equal; NULL ids come first in the order. Input columns with the names of
    added ones give way to them. An empty table gives an empty one.
    """
    given = docs
    docs, id_col, text_col = set_apart(docs, id_col, text_col)
    keyed = docs.select("*", *row_keys(id_col, text_col))
    sentences = F.split(or_empty(text_col), SENTENCE_END, -1)
    spans = keyed.select("_k1", "_k2", F.col(id_col).alias("_id"), F.explode(_spans(sentences, run, min_words)).alias("_s")).select(
        "_k1", "_k2", "_id", F.col("_s.pos").alias("_pos"), F.col("_s.h1").alias("_h1"), F.col("_s.h2").alias("_h2")
    )
    spans = written(spans, "sentence-runs")
    repeated = written(
        spans.groupBy("_h1", "_h2").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_h1", "_h2"), "repeated-runs"
    )
    places = written(attach(spans, repeated, ["_h1", "_h2"], "inner").distinct(), "repeated-places")
    here = F.struct("_id", "_k1", "_k2", "_pos")
    first = places.groupBy("_h1", "_h2").agg(F.min(here).alias("_first"), F.count("*").alias("_n")).where(F.col("_n") > 1)
    covered = lambda rows, name: rows.select(
        "_k1", "_k2", F.explode(F.sequence("_pos", F.col("_pos") + run - 1)).alias("_p")
    ).groupBy("_k1", "_k2").agg(F.collect_set("_p").alias(name))
    # A passage that very many documents share is split over the tasks.
    firsts = first.select("_h1", F.col("_h2").alias("_other"), "_first")
    met = join_hot_keys(places, firsts, "_h1", "inner", hot_keys(places, "_h1")).where(F.col("_h2") == F.col("_other"))
    known = met.select("_k1", "_k2", "_pos", (here != F.col("_first")).alias("_later"))
    marks = covered(known, "_in").join(covered(known.where("_later"), "_gone"), ["_k1", "_k2"], "left")
    joined = attach(keyed, written(marks, "repeated-sentences"), ["_k1", "_k2"])

    def cut(s: Column) -> Column:
        def result(n: Column) -> Column:
            within = lambda c: F.coalesce(F.size(F.filter(c, lambda p: p < n)), F.lit(0)).cast("long")
            kept = F.transform(F.array_except(F.sequence(F.lit(0), n - 1), F.col("_gone")), lambda i: F.get(s, i))
            return F.struct(
                F.when(F.col("_gone").isNull(), or_empty(text_col)).otherwise(F.array_join(kept, "")).alias("text"),
                n.cast("long").alias("sentences"),
                within(F.col("_in")).alias("repeated"),
                within(F.col("_gone")).alias("removed"),
            )

        return bind(F.size(s), result)

    left = joined.withColumn("_cut", F.explode(F.array(bind(sentences, cut)))).select(
        *[F.col("_cut.text").alias(text_col) if c == text_col else F.col(c) for c in docs.columns],
        F.col("_cut.sentences").alias("_sentences"),
        F.col("_cut.repeated").alias("_repeated"),
        F.col("_cut.removed").alias("_removed"),
    )
    return put_back(drop_long_copies(written(left, "sentences-left"), id_col, text_col), given)
