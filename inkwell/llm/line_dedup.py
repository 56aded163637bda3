"""Line deduplication by a deletion-neighbourhood join, in SQL expressions only.

Two lines within one edit (a word replaced, added or left out) are equal once a word is deleted
from one or both. Hashing every such variant of a line turns the search into an equality join.
A line that shares neither its first nor its last half with another cannot have such a partner,
so only the others spread out their variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import quoted, small_or_shuffled, table

# From this length on, one edited word leaves at least nine tenths of a line.
MIN_WORDS_NEAR = 10


def words_of(line: Column) -> Column:
    return F.split(F.trim(line, F.lit(" \t\r\f\v")), r"\s+")


def half_keys(words: Column) -> Column:
    """Hashes of a line's first and last half, for its own length and for one word less.

    An edit leaves one of the halves of the shorter line whole, so partners share a key.
    """
    n = F.size(words)
    halves = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    return F.array_distinct(F.array(*(F.xxhash64(F.lit(side), h, part) for h in halves for side, part in (
        ("first", F.slice(words, 1, h)), ("last", F.slice(words, n - h + 1, h))))))


def pair_hash(a: Column, b: Column) -> Column:
    """Hash of two neighbouring words, of 40 bits so that sums over a line stay in range."""
    return F.shiftright(F.xxhash64(a, b), 24)


def add_pair_hashes(lines: DataFrame) -> DataFrame:
    """Add ``padded`` (the words between two empty ones) and ``pairs``, the hashes of neighbours in it."""
    lines = lines.withColumn("padded", F.concat(F.array(F.lit("")), "words", F.array(F.lit(""))))
    return lines.withColumn("pairs", F.zip_with(
        F.slice("padded", 1, F.size("padded") - 1), F.slice("padded", 2, F.size("padded") - 1), pair_hash))


def deletion_keys(total: Column) -> Column:
    """``struct(key, role)`` of every variant of a line with one word deleted, and of the line itself.

    A line's key is the sum of its pair hashes, ``total``. Deleting a word replaces two pairs by one, so
    each variant takes the same short time however long the line. Lines that differ in the word at one
    place share a ``same`` key. A line shares its ``short`` key with the ``long`` keys of lines that have
    one word more.
    """
    def without(i: Column) -> Column:
        padded, pairs = F.col("padded"), F.col("pairs")
        return total - pairs[i - 1] - pairs[i] + pair_hash(padded[i - 1], padded[i + 1])

    def variants(i: Column) -> Column:
        return F.array(F.struct(F.xxhash64(i, without(i)).alias("key"), F.lit("same").alias("role")),
                       F.struct(without(i).alias("key"), F.lit("long").alias("role")))

    whole = F.struct(total.alias("key"), F.lit("short").alias("role"))
    return F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.size("pairs") - 1), variants)), F.array(whole))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word lists differ by one word replaced, added or left out."""
    def common(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), F.lit(False))
        return F.when(first > 0, first - 1).otherwise(F.least(F.size(x), F.size(y)))

    longest = F.greatest(F.size(a), F.size(b))
    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1


def near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of distinct lines that have an earlier line within one edit.

    ``docs`` has ``id`` and ``text``; ``distinct`` has each line's earliest place and half keys.
    """
    halves = distinct.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    partners = halves.join(shared, "half").select("first").distinct()
    wanted = partners.groupBy(F.col("first.id").alias("id")).agg(F.collect_list("first.line").alias("at")).checkpoint()
    texts = docs.join(small_or_shuffled(wanted, 64), "id").select("id", "at", F.split("text", "\n").alias("lines"))
    lines = texts.select("id", "lines", F.explode("at").alias("line"))
    lines = lines.select(F.struct("id", "line").alias("place"), words_of(F.element_at("lines", F.col("line") + 1)).alias("words"))
    lines = add_pair_hashes(lines.dropDuplicates(["place"])).drop("words").checkpoint()

    total = F.aggregate("pairs", F.lit(0).cast("bigint"), lambda a, h: a + h)
    keys = lines.withColumn("total", total).select("place", F.inline(deletion_keys(F.col("total"))))
    groups = keys.groupBy("key").agg(
        F.count("*").alias("n"), *(F.min(F.when(F.col("role") == r, F.col("place"))).alias(r)
                                   for r in ("same", "short", "long"))).where("n > 1").drop("n")
    earliest = F.when(F.col("role") == "same", F.col("same")).when(F.col("role") == "long", F.col("short")).otherwise(
        F.col("long"))
    links = keys.join(groups, "key").select("place", earliest.alias("partner")).where("partner < place")
    links = links.groupBy("place").agg(F.min("partner").alias("partner"))
    partner = lines.select(F.col("place").alias("partner"), F.col("padded").alias("partner_padded"))
    verified = links.join(lines, "place").join(partner, "partner")
    return verified.where(within_one_word(F.col("padded"), F.col("partner_padded"))).select("place")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words_near: int = MIN_WORDS_NEAR) -> DataFrame:
    """Keep each line's earliest occurrence over all documents and drop its later ones.

    Lines are equal if their words are, and near if one word differs, which counts from
    ``min_words_near`` words on. Earlier means a smaller id, then a smaller line number. Blank lines
    stay. Replaces the text by its remaining lines and adds ``n_removed_lines``.
    Null texts stay null, empty ones empty; rows with equal ids count as one document; rows without an
    id are left alone; an empty table gives an empty result. An input column ``n_removed_lines`` is replaced.
    """
    source = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text")).where("id is not null")
    words = F.col("words")
    lines = source.select("id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select("id", "line", words_of(F.col("content")).alias("words")).where(words != F.array(F.lit("")))
    # A hash with another seed guards against lines that share the first hash by chance.
    lines = lines.select(F.struct("id", "line").alias("place"), F.xxhash64(words).alias("key"),
                         F.xxhash64(F.lit("check"), words).alias("check"),
                         F.when(F.size(words) >= min_words_near, half_keys(words)).alias("halves")).checkpoint()
    distinct = lines.groupBy("key", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")).checkpoint()
    near = near_lines(source, distinct.where("halves is not null").select("first", "halves"))
    near = near.select(F.col("place").alias("first"), F.lit(True).alias("near"))
    repeated = distinct.drop("halves").join(near, "first", "left").where("n > 1 or near").drop("n").checkpoint()
    gone = lines.select("place", "key", "check").join(small_or_shuffled(repeated, 64), ["key", "check"])
    gone = gone.where("near or place != first").groupBy(F.col("place.id").alias("removed_id")).agg(
        F.collect_set("place.line").alias("removed")).checkpoint()

    text = F.col(quoted(text_col))
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    joined = docs.drop("n_removed_lines").join(small_or_shuffled(gone, 128), F.col(quoted(id_col)) == F.col("removed_id"), "left")
    joined = joined.withColumn(text_col, F.when(F.col("removed").isNull(), text).otherwise(rest))
    joined = joined.withColumn("n_removed_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint"))
    return joined.drop("removed_id", "removed")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the lines left that no earlier line repeats."""
    return drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
