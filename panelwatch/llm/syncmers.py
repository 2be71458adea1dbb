"""Document fingerprints from closed syncmers.

A text is read as a sequence of words.  A run of k words is an anchor when the
least hash among its words stands first or last in the run: the choice looks at
the run alone and so does the anchor's hash, hence the same passage yields the
same anchors in any text.  Anchors are kept in the order of the text, and equal
ones count as a match where that order agrees.  Built from DataFrame functions
only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table

RUN_WORDS = 8
#: Of a longer unbroken run, this many characters at its end are a word and each one before is,
#: so that what a word is depends on what stands near it alone.
WORD_CHARS = 24
#: Rows per bucket of neighbouring documents, and the most buckets made.
BUCKET_ROWS, MOST_BUCKETS = 2000, 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, k: int = RUN_WORDS) -> Column:
    """The anchors of a text in order, as 32-bit hashes.  Where no run is chosen,
    the one with the least hash is the anchor; a text shorter than one run is
    one anchor, and only one without words (or NULL) has none."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"\S{{1,{WORD_CHARS}}}+(?!\S)|\S"), F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def chosen(h: Column) -> Column:
        run = lambda i: [F.get(h, i + j) for j in range(k)]
        at_edge = lambda i: F.least(F.get(h, i), F.get(h, i + (k - 1))) <= F.least(*run(i)[1:-1])
        starts = F.sequence(F.lit(0), F.size(h) - k)
        hashed = lambda starts: F.transform(starts, lambda i: F.hash(*run(i)))
        found = bound(hashed(F.filter(starts, at_edge)), lambda f: F.when(F.size(f) > 0, f)
                      .otherwise(F.array(F.array_min(hashed(starts)))))
        return F.when(F.size(h) >= k, found).when(F.size(h) > 0, F.array(F.hash(h))) \
            .otherwise(F.array().cast("array<int>"))
    return bound(hashes, chosen)


def matches(a: Column, b: Column) -> Column:
    """Places (in a, in b) of equal anchors, in the order of ``a``.  Every anchor
    matches once at most: the first of its kind in one text with the first in the other, and so on."""
    # One number per anchor: its hash, then a bit for the text, then its place.
    filed = lambda found, side: F.transform(found, lambda h, i: F.shiftleft(h.cast("long"), 32) + F.lit(side << 31) + i)
    kind, place = lambda x: F.shiftright(x, 31), lambda x: x.bitwiseAND(F.lit((1 << 31) - 1))

    def paired(both: Column, starts: Column) -> Column:
        def of(start: Column, n: Column) -> Column:
            other, end = F.get(starts, n + 1), F.coalesce(F.get(starts, n + 2), F.size(both))
            same = F.shiftright(F.get(both, start), 32) == F.shiftright(F.get(both, other), 32)
            pairs = F.transform(F.sequence(F.lit(0), F.least(other - start, end - other) - 1), lambda i: F.struct(
                place(F.get(both, start + i)).alias("a"), place(F.get(both, other + i)).alias("b")))
            return F.when(same, pairs).otherwise(F.array().cast("array<struct<a: bigint, b: bigint>>"))
        return F.sort_array(F.flatten(F.transform(starts, of)))

    def starts(both: Column) -> Column:
        new = lambda x, i: (i == 0) | (kind(x) != kind(F.get(both, i - 1)))
        marked = F.transform(both, lambda x, i: F.when(new(x, i), i))
        return F.filter(marked, F.isnotnull)

    return bound(F.sort_array(F.concat(filed(a, 0), filed(b, 1))),
                 lambda both: bound(starts(both), lambda s: paired(both, s)))


def in_line(found: Column) -> Column:
    """How many matches have the same match before or after them in both texts.
    Moved passages and insertions of any length keep theirs; a single match counts."""
    by_other = F.sort_array(F.transform(found, lambda m, i: F.struct(m["b"].alias("b"), i.alias("i"))))
    follows = lambda x, y: F.coalesce(y == x + 1, F.lit(False))
    kept = bound(F.transform(by_other, lambda m: m["i"]), lambda order: F.size(F.filter(
        order, lambda x, j: follows(x, F.get(order, j + 1)) | follows(F.get(order, j - 1), x))))
    return F.greatest(kept, F.least(F.size(found), F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors that line up, relative to the mean number of both texts;
    two texts without words are alike."""
    sizes = F.size(a) + F.size(b)
    return F.when(sizes == 0, 1.0).otherwise(2.0 * bound(matches(a, b), in_line) / sizes)


def as_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def with_next(rows: DataFrame, key: str, order: list[str], carried: list[str]) -> DataFrame:
    """``rows`` with ``next``, a struct of the ``carried`` columns of the row that
    follows in ascending ``key`` (ties by ``order``, NULL keys first), the first after the last.

    Rows are dealt into buckets of neighbouring keys that start at keys of the
    table; the rows with such a key also stand at the end of the bucket before,
    so every row finds its successor in its own bucket.
    """
    n, nulls, least = rows.agg(F.count("*"), F.count_if(F.col(key).isNull()), F.min(key)).first()
    buckets = int(min(MOST_BUCKETS, n // BUCKET_ROWS))
    bounds = []
    if buckets > 1:
        shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
        bounds = rows.agg(F.percentile_approx(key, shares, 10 * MOST_BUCKETS)).first()[0]
        bounds = sorted(b for b in set(bounds) if b != least)
    kind = rows.schema[key].dataType
    starts = F.lit(bounds) if bounds else F.array()
    starts = starts.cast(f"array<{kind.simpleString()}>")
    bucket = F.size(F.filter(starts, lambda b: b <= F.coalesce(F.col(key), F.lit(least))))
    first = F.col(key).isNull() if nulls else F.col(key) == F.lit(least)
    guest_of = F.when(first, F.lit(len(bounds))).when(F.array_contains(starts, F.col(key)), bucket - 1)
    places = F.filter(F.array(F.struct(F.lit(False).alias("guest"), bucket.alias("bucket")),
                              F.struct(F.lit(True).alias("guest"), guest_of.alias("bucket"))), lambda p: p["bucket"].isNotNull())
    dealt = rows.select("*", F.inline(places))
    by = ", ".join(f"`{c}`" for c in ["guest", key, *order])
    following = F.expr(f"lead(struct({', '.join(f'`{c}`' for c in carried)})) OVER (PARTITION BY bucket ORDER BY {by})")
    return dealt.withColumn("next", following).where("NOT guest").drop("guest", "bucket")


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last quarter replaced by as much of the start of ``other``."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(other, F.lit(1), quarter))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike the
    document is to the edited text and to the next document.  A NULL text counts
    as empty, repeated rows follow each other, and an empty table gives no rows."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("own", anchors(F.col("text"))), "doc_id", ["text"], ["text", "own"])
    rows = rows.withColumn("edited", edited(F.col("text"), F.col("next.text"))) \
        .withColumn("changed", anchors(F.col("edited")))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next.own")).alias("near_next"))
