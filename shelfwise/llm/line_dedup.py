"""Removal of repeated passages by overlapping windows of lines.

Windows of consecutive lines are hashed and counted over all documents. Each
window that occurs again is removed where it is not the first, and overlapping
windows merge into one removed stretch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import without, written

# A line ends at a line break, with the blank lines behind it, or at the white space after a sentence, so that a
# paragraph kept on one line has lines as well. From its seventh word on it also ends after a word whose last character
# is e, s or not ASCII: two copies of a part of a long sentence soon come to the same places.
LINE = (r"(?s)(?=.)(?:[^\n ]*+(?<![.!?]) ){0,6}+(?:[^\n ]*+(?<![.!?es]|[^\x00-\x7F]) )*+[^\n ]*+"
        r"(?: (?:[ \t\r]*+\n)*+|\n(?:[ \t\r]*+\n)*+|\z)")
FREQUENT = 1000  # windows whose first place is told to all tasks


def _once(df: DataFrame, value: Column, name: str, *columns: str) -> DataFrame:
    """Add a computed column. Spark would repeat a plain projection inside each lambda that uses it; behind a
    generator it is computed once a row."""
    return df.select(*columns, F.explode(F.array(value)).alias(name))


def _windows(window: int, min_chars: int) -> Column:
    """Start, end and hash of each window over the column ``lines`` (hash and length of each line); of a shorter
    text, the one window that holds it all."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - window, F.lit(0)))

    def one(start: Column) -> Column:
        parts = [F.get("lines", start + i) for i in range(window)]
        n = sum((F.coalesce(x["n"], F.lit(0)) for x in parts), F.lit(0))
        return F.when(n >= min_chars, F.struct(start.alias("start"), (start + window).alias("end"),
                                               F.xxhash64(*[x["h"] for x in parts]).alias("h"), n.alias("n"))).otherwise(longer(start))

    def grown(w: Column, following: Column) -> Column:
        return F.aggregate(following, w, lambda w, x: F.when((w["n"] >= min_chars) & (w["end"] - w["start"] >= window), w).otherwise(F.struct(
            w["start"].alias("start"), (w["end"] + 1).alias("end"), F.xxhash64(w["h"], x["h"]).alias("h"), (w["n"] + x["n"]).alias("n"))))

    def longer(start: Column) -> Column:
        nothing = F.struct(start.alias("start"), start.alias("end"), F.lit(0).cast("long").alias("h"), F.lit(0).alias("n"))
        few = window + 3  # lines that mostly reach the floor
        # All lines but the first and last hold a character, so as many as the floor and two reach it.
        return F.get(F.transform(F.array(grown(nothing, F.slice("lines", start + 1, few))), lambda w: F.when(w["n"] >= min_chars, w).otherwise(
            grown(w, F.slice("lines", start + 1 + few, max(1, min_chars + 2 - few))))), F.lit(0))

    whole = lambda w: (w["start"] == 0) & (w["end"] >= F.size("lines")) & (w["n"] > 0)
    return F.filter(F.transform(starts, one), lambda w: (w["n"] >= min_chars) | whole(w))


def drop_repeated_lines(docs: DataFrame, window: int = 3, min_chars: int = 40, text: str = "text",
                        key: str = "doc_id") -> DataFrame:
    """Remove from each text the lines that repeat an earlier passage of ``window`` lines.

    A line ends at a line break or a sentence end, a long one also at words that
    their last character chooses. The first occurrence, by ``key`` (an integer)
    and then place in the text, stays; later ones go, in the same text as well.
    Short passages repeat by chance, so a window under ``min_chars`` characters
    takes in the lines behind it until it has them; a whole text that is shorter
    counts as it is. Kept text is unchanged, byte for byte.

    Every row stays: a text that only repeats others becomes empty, null stays
    null. Rows that share both key and text are one document and get the same
    text; a null key comes first. Windows are told apart by 64-bit hashes.
    ``n_lines`` and ``n_removed`` are added and replace columns of that name."""
    docs = without(docs, ["n_lines", "n_removed"])
    columns = docs.columns
    own = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("key"),
                      F.xxhash64(text).alias("version"))
    lines_of = lambda t: F.regexp_extract_all(t, F.lit(LINE), F.lit(0))
    # White space at the ends of a line doesn't tell lines apart.
    trimmed = lambda x: F.btrim(x, F.lit(" \t\r\n"))
    hashed = F.transform(lines_of(F.col("row")[text]), lambda x: F.struct(F.xxhash64(trimmed(x)).alias("h"), F.length(trimmed(x)).alias("n")))
    # Texts are cut and hashed once; all that follows reads these few numbers per window.
    hashes = written(_once(own, hashed, "lines", "key", "version").select(
        "key", "version", F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
        _windows(window, min_chars).alias("windows")), "windows")
    places = hashes.select("key", "version", F.inline("windows")).drop("n")
    # Windows that are frequent in a part of the texts would overload a task: their first place is looked for
    # beforehand and told to the others. Which ones these are makes no difference to the result.
    part = places.where(F.pmod(F.xxhash64("key", "version"), F.lit(32)) == 0).groupBy("h").count()
    frequent = [r.h for r in part.where("count > 1").orderBy(F.desc("count"), "h").limit(FREQUENT).collect()]
    place = F.struct("key", "version", "start")
    first = places.where(F.col("h").isin(frequent)).groupBy("h").agg(F.min(place).alias("first"))
    known = places.join(F.broadcast(first), "h", "left").withColumn("repeats", place > F.col("first")).drop("first")
    order = Window.partitionBy("h", F.when(F.col("repeats").isNotNull(), F.xxhash64(place))).orderBy("key", "version", "start")
    later = (known.withColumn("nth", F.dense_rank().over(order)).where(F.coalesce("repeats", F.col("nth") > 1))
             .select("key", "version", F.struct("start", "end").alias("span"), F.lit(0).alias("n_lines")))
    facts = (later.unionByName(hashes.select("key", "version", "n_lines"), allowMissingColumns=True)
             .groupBy(F.col("key").alias("k"), F.col("version").alias("v"))
             .agg(F.array_sort(F.collect_set("span")).alias("spans"), F.max("n_lines").alias("n_lines")))

    # Windows that touch or overlap cover one stretch; a later one never ends earlier.
    spans = F.col("spans")
    begins = F.transform(F.filter(spans, lambda s, i: (i == 0) | (s["start"] > F.get(spans, i - 1)["end"])), lambda s: s["start"])
    ends = F.transform(F.filter(spans, lambda s, i: (i == F.size(spans) - 1) | (F.get(spans, i + 1)["start"] > s["end"])), lambda s: s["end"])
    merged = facts.select("k", "v", "n_lines", begins.alias("begins"), ends.alias("ends"))
    joined = own.join(merged, (F.col("key") == F.col("k")) & (F.col("version") == F.col("v")))
    changed, n = F.size("begins") > 0, F.col("n_lines")
    joined = _once(joined, F.when(changed, lines_of(F.col("row")[text])), "lines", "row", "begins", "ends", "n_lines")
    kept_from, kept_to = F.concat(F.array(F.lit(0)), "ends"), F.concat("begins", F.array(n))
    kept = F.transform(F.arrays_zip(kept_from.alias("a"), kept_to.alias("b")), lambda x: F.array_join(
        F.slice("lines", x["a"] + 1, F.greatest(x["b"] - x["a"], F.lit(0))), ""))
    gone = F.aggregate(F.arrays_zip(F.col("begins").alias("a"), F.col("ends").alias("b")), F.lit(0),
                       lambda total, x: total + F.least(x["b"], n) - x["a"])
    values = [F.when(changed, F.array_join(kept, "")).otherwise(F.col("row")[c]).alias(c) if c == text
              else F.col("row")[c].alias(c) for c in columns]
    return joined.select(*values, "n_lines", gone.alias("n_removed"))
