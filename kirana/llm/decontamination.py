"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

An item counts as leaked where a window of it, ``WINDOW_WORDS`` consecutive
words, stands in a document. A window can only stand where all its shingles do,
so it is enough to look for the one that is rarest in the corpus: it is the
whole prefix that an exact match has to share. Where that shingle is met, its
place in the window fixes where the window would begin. Places that begin before
the text or end after it are dropped, and the words of the others are compared.

Everything runs as Spark expressions. Only shingles that occur in the benchmark
leave the first scan, and document texts move once, to meet their candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import given_id, hashed_texts, materialised, read_documents
from kirana.operators.joins import bounded_broadcast
from kirana.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between words, once A-Z are in lower case
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column) -> Column:
    """The words of a text in order; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, GAPS), "")


def shingles(rows: DataFrame, sizes: list[int], *kept: str) -> DataFrame:
    """Hashes of all runs of so many ``words``, by ``position``: one row each, with the columns ``kept``."""
    many = F.size("words")
    ahead = [F.slice("words", F.lit(k + 1), many).alias(f"w{k}") for k in range(max(sizes))]
    placed = rows.select(*kept, F.posexplode(F.arrays_zip(*ahead)).alias("position", "run"))
    runs = [F.when(F.col(f"run.w{k - 1}").isNotNull(), F.xxhash64(*(f"run.w{i}" for i in range(k)))) for k in sizes]
    hashes = runs[0].alias("shingle") if len(runs) == 1 else F.explode(F.array(*runs)).alias("shingle")
    return placed.select(*kept, "position", hashes).where("shingle is not null")


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Every window of every item: ``item`` as text, ``window`` as its words joined, and ``words``.

    An item with fewer words than a window is one window; one without words has none.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text").cast("string")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = items.where(F.size("words") > 0).select("item", F.transform(starts, lambda at: F.slice("words", at, window_words)).alias("windows"))
    return windows.select("item", F.explode("windows").alias("words")).select("item", F.array_join("words", " ").alias("window"), "words").distinct()


def candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a window's rarest shingle stands: ``doc_id``, ``text_hash``, ``start``, ``length``, ``window``.

    ``windows`` has each window once. Rarity is counted over all documents; a
    window with a shingle that no document has is in none of them.
    """
    sized = windows.withColumn("size", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    sizes = sorted(row["size"] for row in sized.select("size").distinct().collect()) or [SHINGLE_WORDS]  # SHINGLE_WORDS values at most
    parts = [shingles(sized.where(F.col("size") == size), [size], "window", "words") for size in sizes]
    own = parts[0]
    for part in parts[1:]:
        own = own.union(part)
    own = materialised(own.select("window", F.size("words").alias("length"), F.col("position").alias("offset"), "shingle"))

    split = texts.select("doc_id", "text_hash", words_of("text").alias("words")).withColumn("n_words", F.size("words"))
    known = own.select("shingle").distinct()
    met = materialised(shingles(split, sizes, "doc_id", "text_hash", "n_words").join(bounded_broadcast(known), "shingle"))
    counts = met.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        own.join(counts, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "length", "rarest.offset", "rarest.shingle")
    )
    start = F.col("position") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    return met.join(bounded_broadcast(rarest), "shingle").where(fits).select("doc_id", "text_hash", start.alias("start"), "length", "window")


def covered(places: Column) -> Column:
    """How many positions lie in any of the places, which are in order of their starts."""

    def add(seen: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        new = F.greatest(end - F.greatest(place["start"], seen["upto"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(end, seen["upto"]).alias("upto"))

    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), add, lambda seen: seen["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item.

    Words are runs of digits, letters and everything beyond ASCII, with A-Z in
    lower case. Returns per input row ``doc_id``, ``n_words``, ``n_hit`` words
    inside any window, ``n_items`` whose windows occur, ``items_sha256`` of
    their ids (sorted as text, joined by commas) and ``contaminated``.

    A null or empty text has no words and no hits; an item without words matches
    nothing. A null item id is an item with an empty id, and rows that share an
    id are one item. Repeated documents are each reported. Other columns are
    ignored; an empty benchmark leaves every document clean.
    """
    texts = hashed_texts(documents)
    windows = materialised(item_windows(benchmark, window_words))
    places = candidates(texts, windows.select("window", "words").distinct())
    places = places.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "length", "window"))).alias("places"))

    # ``words`` is read twice, so that Spark computes it once per row and not once per candidate.
    joined = texts.join(places.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").withColumn("words", words_of("text"))
    same = lambda place: F.array_join(F.slice("words", place["start"] + 1, place["length"]), " ") == place["window"]
    judged = materialised(joined.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.filter("places", same).alias("places")))

    found = judged.select("doc_id", "text_hash", F.explode(F.transform("places", lambda place: place["window"])).alias("window")).distinct()
    known = found.join(windows.select("window", "item"), "window").groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("item")).alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce(covered(F.col("places")), F.lit(0)).cast("long")
    return judged.join(known, ["doc_id", "text_hash"], "left").select(
        given_id(),
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    return contamination(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
